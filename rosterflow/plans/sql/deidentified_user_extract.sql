-- Each step counts, among the users not yet released, those who share the traits that are still shown.
WITH traits AS (
    SELECT id, city, state, country, gender_key AS gender, (year(birth_date) // 10 * 10)::INT AS birth_decade
    FROM typed_users
),
by_city AS (
    SELECT *, if(count(*) OVER (PARTITION BY country, birth_decade, gender, state, city) >= 5, 0, NULL) AS hidden
    FROM traits
),
by_state AS (
    SELECT * REPLACE (coalesce(hidden, if(count(*) OVER peers >= 5, 1, NULL)) AS hidden)
    FROM by_city WINDOW peers AS (PARTITION BY hidden, country, birth_decade, gender, state)
),
by_gender AS (
    SELECT * REPLACE (coalesce(hidden, if(count(*) OVER peers >= 5, 2, NULL)) AS hidden)
    FROM by_state WINDOW peers AS (PARTITION BY hidden, country, birth_decade, gender)
),
by_decade AS (
    SELECT * REPLACE (coalesce(hidden, if(count(*) OVER peers >= 5, 3, NULL)) AS hidden)
    FROM by_gender WINDOW peers AS (PARTITION BY hidden, country, birth_decade)
),
by_country AS (
    SELECT * REPLACE (coalesce(hidden, if(count(*) OVER peers >= 5, 4, NULL)) AS hidden)
    FROM by_decade WINDOW peers AS (PARTITION BY hidden, country)
)
SELECT
    sha256('trial-secret:' || id) AS pseudonym,
    hidden AS release_round,
    if(hidden < 1, city, NULL) AS city,
    if(hidden < 2, state, NULL) AS state,
    country,
    if(hidden < 3, gender, NULL) AS gender,
    if(hidden < 4, birth_decade, NULL) AS birth_decade
FROM by_country
WHERE hidden IS NOT NULL
