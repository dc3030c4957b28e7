-- The stored users with real dates, their age on 2024-02-01, and the pieces of their address.
WITH parts AS (
    SELECT
        *,
        [
            if(regexp_matches(text, '^\d{4}-\d\d-\d\d') AND text >= '0001', TRY_CAST(text[:10] AS DATE), NULL)
            FOR text IN [dob, registered_date]
        ] AS dates,
        [
            if(piece = 'None' OR trim(piece, ' ') = '' OR len(cut) < 4, NULL, piece)
            FOR piece IN [array_to_string(cut[:-4], ', '), cut[-3], cut[-2], cut[-1]]
        ] AS pieces
    FROM (SELECT *, string_split(address, ', ') AS cut FROM stored_users)
)
SELECT
    * EXCLUDE (cut, dates, pieces),
    dates[1] AS birth_date,
    dates[2] AS registered_on,
    if(birth_date <= DATE '2024-02-01', (20240201 - strftime(birth_date, '%Y%m%d')::INT) // 10000, NULL) AS age,
    pieces[1] AS street,
    pieces[2] AS city,
    pieces[3] AS state,
    pieces[4] AS country,
    nullif(lower(trim(gender, ' ')), '') AS gender_key,
    nullif(lower(trim(email, ' ')), '') AS email_key,
    nullif(lower(trim(username, ' ')), '') AS username_key,
    regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits
FROM parts
