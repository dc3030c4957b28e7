-- Each parsed message with the id that it supplied, if that is valid, and the id under which it is stored.
SELECT
    * EXCLUDE (id, digits),
    id AS raw_id,
    if(digits SIMILAR TO '[0-9a-fA-F]{32}', TRY_CAST(digits AS UUID)::VARCHAR, NULL) AS supplied_id,
    coalesce(supplied_id, msg_partition || ':' || msg_offset) AS user_ref,
    coalesce(
        supplied_id,
        regexp_replace(md5('v1:user_data:' || user_ref), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-8\3-8\4-\5')
    ) AS id
FROM (
    SELECT *, replace(trim(replace(replace(id, 'urn:', ''), 'uuid:', ''), '{}'), '-', '') AS digits
    FROM parsed_log
)
