SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at), coalesce(status >= 400, true) AS failed
FROM api_responses
