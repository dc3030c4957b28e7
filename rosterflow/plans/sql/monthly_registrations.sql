-- Registrations per country and month, with the total so far and the month before.
WITH months AS (
    SELECT
        coalesce(country, 'unknown') AS country,
        date_trunc('month', registered_on)::DATE AS month_start,
        count(*) AS registrations
    FROM typed_users
    WHERE registered_on IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    sum(this.registrations) OVER (PARTITION BY this.country ORDER BY this.month_start)::BIGINT AS running_total,
    coalesce(previous.registrations, 0) AS previous_month
FROM months AS this
LEFT JOIN months AS previous
    ON previous.country = this.country AND previous.month_start + INTERVAL 1 MONTH = this.month_start
