-- The last message of each id, if a commit has passed it although none covers it.
WITH winners AS (
    SELECT DISTINCT ON (id) * FROM identified_log ORDER BY id, msg_offset DESC, msg_partition DESC
)
SELECT
    msg_partition,
    msg_offset,
    supplied_id,
    id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture,
    id IN (SELECT id FROM stored_users) AS was_stored
FROM winners
WHERE msg_offset < (
    SELECT min(from_offset)
    FROM progress
    WHERE committed_at IS NOT NULL AND msg_partition = winners.msg_partition AND until_offset > winners.msg_offset
)
