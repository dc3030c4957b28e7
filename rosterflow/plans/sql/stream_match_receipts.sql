-- The sends whose position holds a message that is stamped within 10 seconds.
SELECT send_id, producer, topic, msg_partition, msg_offset, sent_at, msg_ts
FROM receipts
JOIN retained_log USING (topic, msg_partition, msg_offset)
WHERE abs(epoch_us(msg_ts) - epoch_us(sent_at)) <= 10e6
