-- The last update or stored row of each account, unless a null value with its id as the key follows.
WITH closures AS (
    SELECT TRY_CAST(digits AS UUID)::VARCHAR AS id, msg_partition, msg_offset, true AS deleted
    FROM (
        SELECT
            *,
            replace(trim(replace(replace(try(decode(msg_key)), 'urn:', ''), 'uuid:', ''), '{}'), '-', '') AS digits
        FROM user_log
    )
    WHERE msg_value IS NULL AND digits SIMILAR TO '[0-9a-fA-F]{32}'
)
SELECT id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
FROM (FROM account_updates UNION ALL BY NAME FROM closures UNION ALL BY NAME FROM stored_users)
QUALIFY deleted IS NULL
    AND row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC NULLS LAST, msg_partition DESC) = 1
