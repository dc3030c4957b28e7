-- Each response counts in the four one-minute windows that hold it.
SELECT
    window_start,
    count(*) AS responses,
    count(*) FILTER (failed) AS failures,
    failures / responses AS failure_rate,
    sum(elapsed_ms)::DOUBLE / count(elapsed_ms) AS mean_elapsed_ms
FROM (
    SELECT *, time_bucket(INTERVAL 15 SECONDS, fetched_at) - to_seconds(unnest([0, 15, 30, 45])) AS window_start
    FROM answers
)
GROUP BY window_start
