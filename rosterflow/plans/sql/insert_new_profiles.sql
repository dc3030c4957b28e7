-- The earliest fetched profile of each email that is not stored, and all profiles without an email.
WITH keyed AS (
    SELECT *, nullif(lower(trim(email, ' ')), '') AS email_key FROM profiles
)
SELECT
    request_id,
    regexp_replace(md5('api:' || request_id), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-8\3-8\4-\5') AS id,
    first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
FROM keyed
ANTI JOIN stored_users ON email_key = lower(trim(stored_users.email, ' '))
QUALIFY email_key IS NULL OR row_number() OVER (PARTITION BY email_key ORDER BY fetched_at, request_id) = 1
