-- One new user per accepted response.
SELECT
    request_id,
    regexp_replace(
        md5('v1:requests:user_data:0:' || request_id), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-8\3-8\4-\5'
    ) AS id,
    first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
FROM profiles
