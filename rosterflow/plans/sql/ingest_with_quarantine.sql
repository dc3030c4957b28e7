-- Every rejected message, and the last passing message of each id.
WITH checked AS (
    SELECT *, CASE WHEN document IS NULL THEN 'unreadable' WHEN email IS NULL THEN 'no_email' END AS reason
    FROM identified_log
)
SELECT
    msg_partition,
    msg_offset,
    if(reason IS NULL, 'table', 'quarantine') AS destination,
    reason,
    supplied_id,
    email,
    username
FROM checked
QUALIFY reason IS NOT NULL
    OR row_number() OVER (PARTITION BY id, reason ORDER BY msg_offset DESC, msg_partition DESC) = 1
