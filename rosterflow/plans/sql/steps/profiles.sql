-- The accepted responses, flattened.
SELECT
    request_id,
    run_id,
    fetched_at,
    profile ->> '$.name.first' AS first_name,
    profile ->> '$.name.last' AS last_name,
    profile ->> '$.gender' AS gender,
    format(
        '{} {}, {}, {}, {}',
        coalesce(profile ->> '$.location.street.number', 'None'),
        coalesce(profile ->> '$.location.street.name', 'None'),
        coalesce(profile ->> '$.location.city', 'None'),
        coalesce(profile ->> '$.location.state', 'None'),
        coalesce(profile ->> '$.location.country', 'None')
    ) AS address,
    profile ->> '$.location.postcode' AS post_code,
    profile ->> '$.email' AS email,
    profile ->> '$.login.username' AS username,
    profile ->> '$.dob.date' AS dob,
    profile ->> '$.registered.date' AS registered_date,
    profile ->> '$.phone' AS phone,
    profile ->> '$.picture.medium' AS picture
FROM judged_answers
WHERE reason IS NULL
