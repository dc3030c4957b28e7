-- The current email of each account that has one.
SELECT lower(trim(email, ' ')) AS email_key, id, username
FROM (FROM last_updates UNION ALL BY NAME FROM stored_users ANTI JOIN last_updates USING (id))
WHERE email_key != ''
