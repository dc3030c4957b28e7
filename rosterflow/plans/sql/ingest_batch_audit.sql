-- The counts of each day's batch.
SELECT
    msg_ts::DATE AS batch_day,
    count(*) AS rows_in,
    count(supplied_id) AS ids_valid,
    count(*) FILTER (coalesce(raw_id, '') = '') AS ids_missing,
    rows_in - ids_valid - ids_missing AS ids_invalid,
    count(DISTINCT id) AS rows_written,
    rows_in - count(coalesce(
        first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
    )) AS rows_all_null
FROM identified_log
GROUP BY batch_day
