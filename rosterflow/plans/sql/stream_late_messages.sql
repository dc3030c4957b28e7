-- The messages that are stamped more than 10 minutes before an earlier one of their partition.
SELECT
    msg_partition,
    msg_offset,
    msg_ts,
    max(msg_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS high_mark,
    (epoch_us(high_mark) - epoch_us(msg_ts)) // 1000000 AS late_seconds
FROM user_log
QUALIFY msg_ts < high_mark - INTERVAL 10 MINUTES
