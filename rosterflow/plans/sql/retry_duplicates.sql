-- The messages that are stamped within 10 seconds of their previous copy.
SELECT
    msg_partition,
    msg_offset,
    lag(msg_offset) OVER copies AS previous_offset,
    supplied_id IS NULL AS makes_extra_user
FROM identified_log
WHERE msg_value IS NOT NULL
WINDOW copies AS (PARTITION BY msg_partition, msg_key, msg_value ORDER BY msg_offset)
QUALIFY abs(epoch_us(msg_ts) - epoch_us(lag(msg_ts) OVER copies)) <= 10e6
