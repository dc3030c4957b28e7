-- What each partition of each topic holds.
SELECT
    topic,
    msg_partition,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    min(msg_ts) AS first_ts,
    max(msg_ts) AS last_ts,
    count(msg_key) AS keyed,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    messages / sum(messages) OVER (PARTITION BY topic) AS share
FROM retained_log
GROUP BY topic, msg_partition
