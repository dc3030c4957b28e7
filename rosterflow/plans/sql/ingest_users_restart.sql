-- The last message of each id, or else its stored row.
SELECT DISTINCT ON (id)
    coalesce(user_ref, id) AS user_ref,
    id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
FROM (FROM identified_log UNION ALL BY NAME FROM stored_users)
ORDER BY id, msg_offset DESC NULLS LAST, msg_partition DESC
