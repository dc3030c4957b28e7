-- Runs, responses and loaded users per run date.
SELECT
    run_date,
    count(DISTINCT run_id) AS runs,
    count(request_id) AS responses,
    count(request_id) FILTER (reason IS NULL) AS users_loaded,
    responses - users_loaded AS dropped,
    sum(users_loaded) OVER (ORDER BY run_date)::BIGINT AS users_total
FROM poll_runs
LEFT JOIN judged_answers USING (run_id)
GROUP BY run_date
