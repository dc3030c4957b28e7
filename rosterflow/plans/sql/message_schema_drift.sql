-- The top-level keys of the readable messages, by JSON type.
WITH members AS (
    SELECT msg_ts, keys, list_reverse(json_type(document, '$.*')) AS kinds, unnest(list_distinct(keys)) AS field_name
    FROM parsed_log
)
SELECT
    field_name,
    CASE kinds[list_position(keys, field_name)]
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number'
    END AS json_type,
    field_name IN (SELECT column_name FROM (DESCRIBE stored_users)) AS in_schema,
    count(*) AS messages,
    min(msg_ts) AS first_ts,
    max(msg_ts) AS last_ts
FROM members
GROUP BY field_name, json_type
