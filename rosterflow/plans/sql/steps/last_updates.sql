SELECT DISTINCT ON (id) *
FROM account_updates
ORDER BY id, msg_offset DESC, msg_partition DESC
