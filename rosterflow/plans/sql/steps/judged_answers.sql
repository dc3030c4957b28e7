-- Each response with its first result, and the reason why it gives no message, if there is one.
WITH parsed AS (
    SELECT *, CASE
        WHEN json_valid(body)
            AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')
        THEN body
    END AS document
    FROM answers
),
checked AS (
    SELECT *, document -> '$.results[0]' AS profile, [
        path
        FOR path IN [
            'name.first', 'name.last', 'gender', 'location.street.number', 'location.street.name', 'location.city',
            'location.state', 'location.country', 'location.postcode', 'email', 'login.username', 'dob.date',
            'registered.date', 'phone', 'picture.medium'
        ]
        IF NOT json_exists(document, '$.results[0].' || path)
    ] AS missing
    FROM parsed
)
SELECT
    *,
    CASE
        WHEN status IS NULL THEN 'transport'
        WHEN failed THEN 'http_error'
        WHEN document IS NULL THEN 'bad_json'
        WHEN NOT json_exists(document, '$.results[0]') THEN 'no_result'
        WHEN len(missing) > 0 THEN 'missing_path'
    END AS reason,
    if(reason = 'missing_path', array_to_string(missing, ','), NULL) AS missing_paths
FROM checked
