-- One user per distinct sign-up value.
SELECT DISTINCT
    sha256(msg_value) AS digest,
    regexp_replace(md5('signup:' || digest), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-8\3-8\4-\5') AS id,
    first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
FROM signup_messages
