-- The last message of each id among those that no commit has passed.
SELECT DISTINCT ON (id)
    msg_partition,
    msg_offset,
    supplied_id,
    id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture,
    id IN (SELECT id FROM stored_users) AS was_stored
FROM identified_log
LEFT JOIN (
    SELECT msg_partition, max(until_offset) AS saved FROM progress WHERE committed_at IS NOT NULL GROUP BY ALL
) USING (msg_partition)
WHERE saved IS NULL OR msg_offset >= saved
ORDER BY id, msg_offset DESC, msg_partition DESC
