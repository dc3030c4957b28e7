-- The offsets that are missing between two neighbours of a partition.
SELECT
    topic,
    msg_partition,
    lag(msg_offset) OVER in_order + 1 AS gap_from,
    msg_offset - 1 AS gap_to,
    gap_to - gap_from + 1 AS missing,
    lag(msg_ts) OVER in_order AS before_ts,
    msg_ts AS after_ts
FROM retained_log
WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
