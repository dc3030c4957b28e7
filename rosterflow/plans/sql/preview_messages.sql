-- The first 20 messages of each day.
SELECT
    msg_ts::DATE AS batch_day,
    row_number() OVER (PARTITION BY batch_day ORDER BY msg_partition, msg_offset)::INT AS row_no,
    msg_partition,
    msg_offset,
    id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
FROM parsed_log
QUALIFY row_no <= 20
