-- Users by every subset of country, gender and age band.
WITH labelled AS (
    SELECT
        coalesce(country, 'unknown') AS country,
        coalesce(gender_key, 'unknown') AS gender,
        coalesce((age // 10 * 10) || '-' || (age // 10 * 10 + 9), 'unknown') AS age_band
    FROM typed_users
)
SELECT country, gender, age_band, count(*) AS users, users / (SELECT count(*) FROM stored_users) AS share
FROM labelled
GROUP BY CUBE (country, gender, age_band)
HAVING users > 0
