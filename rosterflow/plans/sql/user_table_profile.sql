-- Gaps, distinct values, lengths and the most common value of each column.
WITH counted AS (
    SELECT field_name, value, count(*) AS times
    FROM stored_users UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name AS field_name,
    coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(times) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count,
    min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length,
    first(value ORDER BY times DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(times) FILTER (value IS NOT NULL), 0) AS top_count
FROM (DESCRIBE stored_users)
LEFT JOIN counted ON counted.field_name = column_name
GROUP BY column_name
