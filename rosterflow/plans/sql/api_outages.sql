-- Three or more failures in a row, each with the success that ends it.
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (
        PARTITION BY run_id ORDER BY fetched_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS successes_before
    FROM answers
)
SELECT
    run_id,
    first(request_id ORDER BY fetched_at, request_id) AS first_request_id,
    min(fetched_at) AS started_at,
    max(fetched_at) FILTER (failed) AS ended_at,
    count(*) FILTER (failed) AS failures,
    count(*) FILTER (status IS NULL) AS transport_failures,
    max(fetched_at) FILTER (NOT failed) AS recovered_at
FROM numbered
GROUP BY run_id, successes_before
HAVING failures >= 3
