-- The sign-ups whose email a stored user has.
WITH known AS (
    SELECT lower(trim(email, ' ')) AS email_key, count(*) AS stored_accounts, min(id) AS stored_id
    FROM stored_users
    WHERE contains(email, '@')
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, known.*
FROM signup_messages
JOIN known ON email_key = lower(trim(email, ' '))
