-- The sends that failed, are not in the topic, or are there with another size.
SELECT
    send_id,
    producer,
    topic,
    msg_partition,
    msg_offset,
    value_bytes,
    if(msg_ts IS NULL, NULL, coalesce(octet_length(msg_value), 0))::INT AS stored_bytes,
    CASE
        WHEN failed THEN 'failed'
        WHEN stored_bytes IS NULL THEN 'lost'
        WHEN value_bytes != stored_bytes THEN 'size_differs'
    END AS problem
FROM receipts
LEFT JOIN retained_log USING (topic, msg_partition, msg_offset)
WHERE problem IS NOT NULL
