-- Sign-ups per hour and country.
SELECT
    date_trunc('hour', msg_ts) AS hour_start,
    if(len(cut) >= 4 AND cut[-1] != 'None' AND trim(cut[-1], ' ') != '', cut[-1], 'unknown') AS country,
    count(*) AS signups,
    count(*) FILTER (email IS NULL) AS without_email
FROM (SELECT *, string_split(address, ', ') AS cut FROM signup_messages)
GROUP BY ALL
