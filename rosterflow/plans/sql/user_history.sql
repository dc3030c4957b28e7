-- Every update that differs from the one before it starts a version.
WITH starts AS (
    SELECT *, [
        first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
    ] AS fields
    FROM account_updates
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY id ORDER BY msg_offset, msg_partition)
)
SELECT
    id,
    row_number() OVER versions AS version_no,
    first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture,
    msg_partition,
    msg_offset,
    msg_ts AS valid_from,
    lead(msg_ts) OVER versions AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY id ORDER BY msg_offset, msg_partition)
