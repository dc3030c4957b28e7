-- Every planned request with its recorded answer.
SELECT request_id, url, status, if(status IS NULL, NULL, body) AS body
FROM api_requests
LEFT JOIN answers USING (request_id)
