-- The last message of each id.
SELECT DISTINCT ON (id)
    user_ref,
    id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
FROM identified_log
ORDER BY id, msg_offset DESC, msg_partition DESC
