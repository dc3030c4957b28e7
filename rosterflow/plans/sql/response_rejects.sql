-- The responses that give no message.
SELECT request_id, run_id, status, reason, missing_paths, body
FROM judged_answers
WHERE reason IS NOT NULL
