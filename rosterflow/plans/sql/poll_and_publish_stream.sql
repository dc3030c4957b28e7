-- The requests that fall due in the first 300 seconds of their run, with the user published for each.
SELECT
    request_id, api_requests.run_id, status, profiles.request_id IS NOT NULL AS published,
    first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture
FROM api_requests
JOIN poll_runs USING (run_id)
LEFT JOIN answers USING (request_id)
LEFT JOIN profiles USING (request_id)
WHERE epoch_us(due_at) - epoch_us(started_at) BETWEEN 0 AND 300e6
