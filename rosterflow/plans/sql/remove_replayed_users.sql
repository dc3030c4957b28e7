-- The rows that hold only an id, and those that equal a row with a lesser id.
WITH listed AS (
    SELECT id, [
        first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
    ] AS fields
    FROM stored_users
)
SELECT
    id,
    if(list_count(fields) = 0, 'empty', 'copy') AS reason,
    if(reason = 'copy', min(id) OVER (PARTITION BY fields), NULL) AS kept_id
FROM listed
QUALIFY id IS DISTINCT FROM kept_id
