-- The first result of each archived answer, if none of its structs is null.
SELECT DISTINCT
    record_id,
    p.name.first AS first_name,
    p.name.last AS last_name,
    p.gender AS gender,
    format(
        '{} {}, {}, {}, {}',
        coalesce(p.location.street.number::VARCHAR, 'None'),
        coalesce(p.location.street.name, 'None'),
        coalesce(p.location.city, 'None'),
        coalesce(p.location.state, 'None'),
        coalesce(p.location.country, 'None')
    ) AS address,
    p.location.postcode AS post_code,
    p.email AS email,
    p.login.username AS username,
    p.dob.date AS dob,
    p.registered.date AS registered_date,
    p.phone AS phone,
    p.picture.medium AS picture
FROM (SELECT record_id, results[1] AS p FROM nested_profiles)
WHERE p.name IS NOT NULL AND p.location.street IS NOT NULL AND p.login IS NOT NULL
    AND p.dob IS NOT NULL AND p.registered IS NOT NULL AND p.picture IS NOT NULL
