-- The accounts with updates on more than one partition.
WITH marked AS (
    SELECT *, msg_offset = max(msg_offset) OVER (PARTITION BY id, msg_partition) AS last_of_partition
    FROM account_updates
)
SELECT
    id,
    count(DISTINCT msg_partition) AS partitions,
    count(*) AS messages,
    count(*) FILTER (msg_key IS DISTINCT FROM encode(id)) AS wrong_keys,
    last(msg_ts ORDER BY msg_offset, msg_partition) < max(msg_ts) FILTER (last_of_partition) AS stale
FROM marked
GROUP BY id
HAVING partitions > 1
