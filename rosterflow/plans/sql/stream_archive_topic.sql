-- What the archive holds per topic and day.
SELECT
    topic,
    msg_ts::DATE AS msg_day,
    count(*) AS messages,
    count(*) FILTER (msg_value IS NULL) AS null_values,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT (msg_partition, msg_offset)) AS distinct_positions
FROM retained_log
GROUP BY ALL
