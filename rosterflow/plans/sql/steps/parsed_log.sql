-- The 12 text columns of each message. The lists are reversed so that the last of a repeated key is found.
SELECT
    *,
    texts[list_position(keys, 'id')] AS id,
    texts[list_position(keys, 'first_name')] AS first_name,
    texts[list_position(keys, 'last_name')] AS last_name,
    texts[list_position(keys, 'gender')] AS gender,
    texts[list_position(keys, 'address')] AS address,
    texts[list_position(keys, 'post_code')] AS post_code,
    texts[list_position(keys, 'email')] AS email,
    texts[list_position(keys, 'username')] AS username,
    texts[list_position(keys, 'dob')] AS dob,
    texts[list_position(keys, 'registered_date')] AS registered_date,
    texts[list_position(keys, 'phone')] AS phone,
    texts[list_position(keys, 'picture')] AS picture
FROM (
    SELECT *, list_reverse(json_keys(document)) AS keys, list_reverse(document ->> '$.*') AS texts
    FROM message_objects
)
