-- The supplied ids that are not stored as they were sent.
SELECT
    msg_partition,
    msg_offset,
    raw_id,
    if(supplied_id IS NULL, 'replaced', 'respelled') AS outcome,
    supplied_id AS canonical_id,
    id
FROM identified_log
WHERE raw_id != '' AND raw_id IS DISTINCT FROM supplied_id
