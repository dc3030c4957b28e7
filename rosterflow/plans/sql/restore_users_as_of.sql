-- The last update of each account that is stamped before 2024-01-15, or else its stored row.
SELECT DISTINCT ON (id)
    id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture,
    msg_partition,
    msg_offset
FROM (FROM account_updates WHERE msg_ts < TIMESTAMP '2024-01-15' UNION ALL BY NAME FROM stored_users)
ORDER BY id, msg_offset DESC NULLS LAST, msg_partition DESC
