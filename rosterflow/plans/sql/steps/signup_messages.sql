SELECT *
FROM identified_log
WHERE supplied_id IS NULL AND coalesce(
    first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
) IS NOT NULL
