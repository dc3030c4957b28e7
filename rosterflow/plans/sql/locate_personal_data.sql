-- Every record with the ids that may name its account, best first, and then the records of each email.
WITH sources AS (
    SELECT 'stored' AS source, id AS record_key, [id] AS ids, email FROM stored_users
    UNION ALL
    SELECT 'message', msg_partition || ':' || msg_offset, [id, try(decode(msg_key))], email FROM parsed_log
    UNION ALL
    SELECT 'legacy', export_id::VARCHAR, [id], email FROM legacy_users
    UNION ALL
    SELECT 'archived', record_id::VARCHAR, [], unnest([result.email FOR result IN results]) FROM nested_profiles
    UNION ALL
    SELECT 'response', request_id::VARCHAR, [], unnest([
        found ->> '$' FOR found IN json_extract(document, '$.results[*].email') IF json_type(found) = 'VARCHAR'
    ])
    FROM judged_answers
),
records AS (
    SELECT
        source,
        record_key,
        if(contains(email, '@'), lower(trim(email, ' ')), NULL) AS email_key,
        [
            TRY_CAST(digits AS UUID)::VARCHAR
            FOR digits IN [replace(trim(replace(replace(id, 'urn:', ''), 'uuid:', ''), '{}'), '-', '') FOR id IN ids]
            IF digits SIMILAR TO '[0-9a-fA-F]{32}'
        ][1] AS account
    FROM sources
),
concerned AS (
    SELECT email_key, account, source, record_key FROM records
    UNION
    SELECT held.email_key, account, source, record_key
    FROM (SELECT DISTINCT email_key, account FROM records) AS held JOIN records USING (account)
)
SELECT
    email_key,
    count(DISTINCT account) AS accounts,
    count(*) FILTER (source = 'stored') AS stored_rows,
    count(*) FILTER (source = 'message') AS messages,
    count(*) FILTER (source = 'legacy') AS legacy_rows,
    count(*) FILTER (source = 'archived') AS archived_rows,
    count(*) FILTER (source = 'response') AS responses
FROM concerned
WHERE email_key IS NOT NULL
GROUP BY email_key
