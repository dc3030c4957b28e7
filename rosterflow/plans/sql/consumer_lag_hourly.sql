-- Per partition and hour, the messages that have come by its end and that no commit has passed.
WITH hours AS (
    SELECT msg_partition, date_trunc('hour', msg_ts) AS hour_start, count(*) AS arrived FROM user_log GROUP BY ALL
),
saved AS (
    SELECT *, (
        SELECT max(until_offset)
        FROM progress
        WHERE msg_partition = hours.msg_partition AND committed_at < hour_start + INTERVAL 1 HOUR
    ) AS saved_offset
    FROM hours
)
SELECT *, (
    SELECT count(*)
    FROM user_log
    WHERE msg_partition = saved.msg_partition
        AND msg_ts < hour_start + INTERVAL 1 HOUR
        AND coalesce(msg_offset >= saved_offset, true)
) AS backlog
FROM saved
