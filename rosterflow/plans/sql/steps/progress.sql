SELECT DISTINCT * EXCLUDE (started_at) REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at)
FROM consumer_batches
