SELECT *
FROM retained_log
WHERE topic = 'user_data'
