SELECT * REPLACE (make_timestamp(epoch_us(msg_ts)) AS msg_ts)
FROM topic_messages
