-- Every holder of a username but the one who registered first.
SELECT
    id,
    username_key,
    first(id) OVER (PARTITION BY username_key ORDER BY registered_on NULLS LAST, id) AS owner_id,
    count(*) OVER (PARTITION BY username_key) AS holders
FROM typed_users
WHERE username_key IS NOT NULL
QUALIFY id != owner_id
