SELECT DISTINCT
    * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at, make_timestamp(epoch_us(acked_at)) AS acked_at),
    msg_partition IS NULL OR msg_offset IS NULL AS failed
FROM send_receipts
