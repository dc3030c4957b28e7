-- The last exported row of each id, with nulls in the columns that the export lacks.
WITH checked AS (
    SELECT
        * EXCLUDE (id),
        if(digits SIMILAR TO '[0-9a-fA-F]{32}', TRY_CAST(digits AS UUID)::VARCHAR, NULL) AS supplied_id
    FROM (
        SELECT *, replace(trim(replace(replace(id, 'urn:', ''), 'uuid:', ''), '{}'), '-', '') AS digits
        FROM legacy_users
    )
),
identified AS (
    SELECT * REPLACE (post_code::VARCHAR AS post_code), coalesce(
        supplied_id,
        regexp_replace(
            md5('export/legacy_users:' || export_id), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-8\3-8\4-\5'
        )
    ) AS id
    FROM checked
)
SELECT DISTINCT ON (id)
    export_id,
    supplied_id,
    id, first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture,
    id IN (SELECT id FROM stored_users) AS was_stored
FROM (FROM identified UNION ALL BY NAME FROM stored_users WHERE false)
ORDER BY id, export_id DESC
