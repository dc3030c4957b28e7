-- Every message as 12 text columns.
SELECT
    msg_partition,
    msg_offset,
    CASE
        WHEN document IS NOT NULL THEN 'object'
        WHEN regexp_matches(payload, '[^ \t\r\n]') THEN 'unreadable'
        ELSE 'empty'
    END AS form,
    id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
FROM parsed_log
