-- Sends, failures and waits for acknowledgements per producer and day.
WITH sends AS (
    SELECT
        producer,
        sent_at::DATE AS send_day,
        failed,
        if(failed, NULL, epoch_us(acked_at) - epoch_us(sent_at)) AS wait,
        if(failed, error_text, NULL) AS cause,
        count(cause) OVER (PARTITION BY producer, send_day, cause) AS same_cause
    FROM receipts
)
SELECT
    producer,
    send_day,
    count(*) AS sends,
    count(*) FILTER (failed) AS failures,
    count(*) FILTER (wait > 10e6) AS slow_acks,
    first(cause ORDER BY same_cause DESC, cause) AS top_error,
    sum(wait)::DOUBLE / (1000 * count(wait)) AS mean_ack_ms,
    max(wait) / 1000 AS max_ack_ms
FROM sends
GROUP BY producer, send_day
