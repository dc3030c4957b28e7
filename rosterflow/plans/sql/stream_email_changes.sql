-- The updates whose email differs from the account's previous one.
SELECT
    msg_partition,
    msg_offset,
    id,
    lag(email_key) OVER (PARTITION BY id ORDER BY msg_offset, msg_partition) AS old_email,
    email_key AS new_email,
    msg_ts AS changed_at
FROM (SELECT *, lower(trim(email, ' ')) AS email_key FROM account_updates)
WHERE email_key != ''
QUALIFY old_email != new_email
