-- The last update of each account, and every message that names none.
SELECT DISTINCT ON (user_ref) msg_partition, msg_offset, msg_ts, octet_length(msg_value)::INT AS value_bytes
FROM identified_log
ORDER BY user_ref, msg_offset DESC, msg_partition DESC
