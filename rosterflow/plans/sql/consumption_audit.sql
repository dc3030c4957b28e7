-- The messages that were not read and committed exactly once.
SELECT
    message.msg_partition,
    msg_offset,
    count(*) FILTER (from_offset <= msg_offset) AS reads,
    count(committed_at) FILTER (from_offset <= msg_offset) AS commits,
    CASE
        WHEN commits = 0 THEN if(count(committed_at) > 0, 'skipped', 'pending')
        WHEN reads > 1 THEN 'replayed'
    END AS verdict
FROM user_log AS message
LEFT JOIN progress ON progress.msg_partition = message.msg_partition AND msg_offset < until_offset
GROUP BY message.msg_partition, msg_offset
HAVING verdict IS NOT NULL
