-- The last non-null value of each field of each account.
WITH versions AS (
    SELECT
        id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture,
        row_number() OVER (PARTITION BY id ORDER BY msg_offset NULLS FIRST, msg_partition) AS version_no
    FROM (FROM account_updates UNION ALL BY NAME FROM stored_users)
)
SELECT id, arg_max(COLUMNS(* EXCLUDE (id, version_no)), version_no)
FROM versions
GROUP BY id
