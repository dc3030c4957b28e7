SELECT *
FROM identified_log
WHERE supplied_id IS NOT NULL
