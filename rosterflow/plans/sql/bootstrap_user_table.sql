-- Setting the table up again changes no stored user.
SELECT id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
FROM stored_users
