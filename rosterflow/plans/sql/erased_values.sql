-- The last value of each field, if another state of the account follows the one that holds it.
WITH states AS (
    SELECT
        id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture,
        row_number() OVER in_order AS state_no,
        lead(msg_partition) OVER in_order AS next_partition,
        lead(msg_offset) OVER in_order AS next_offset
    FROM (FROM account_updates UNION ALL BY NAME FROM stored_users)
    WINDOW in_order AS (PARTITION BY id ORDER BY msg_offset NULLS FIRST, msg_partition)
),
held AS (
    UNPIVOT states ON * EXCLUDE (id, state_no, next_partition, next_offset) INTO NAME field_name VALUE lost_value
)
SELECT id, field_name, lost_value, next_partition AS msg_partition, next_offset AS msg_offset
FROM held
QUALIFY state_no = max(state_no) OVER (PARTITION BY id, field_name) AND next_offset IS NOT NULL
