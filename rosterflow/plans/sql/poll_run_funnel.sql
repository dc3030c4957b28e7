-- Where the planned requests of each run ended.
WITH outcomes AS (
    SELECT request.run_id, if(answer.request_id IS NULL, 'unanswered', coalesce(reason, 'accepted')) AS stage
    FROM api_requests AS request
    LEFT JOIN judged_answers AS answer USING (request_id)
)
SELECT
    run_id,
    run_date,
    run_state,
    count(stage) AS planned,
    count(*) FILTER (stage = 'unanswered') AS unanswered,
    count(*) FILTER (stage = 'transport') AS transport,
    count(*) FILTER (stage = 'http_error') AS http_error,
    count(*) FILTER (stage = 'bad_json') AS bad_json,
    count(*) FILTER (stage = 'no_result') AS no_result,
    count(*) FILTER (stage = 'missing_path') AS missing_path,
    count(*) FILTER (stage = 'accepted') AS accepted
FROM poll_runs
LEFT JOIN outcomes USING (run_id)
GROUP BY ALL
