-- Each rule that a stored user breaks.
SELECT id, rule_name
FROM (
    SELECT id, unnest([
        if(trim(first_name, ' ') != '' AND trim(last_name, ' ') != '', NULL, 'name'),
        if(username_key IS NOT NULL, NULL, 'username'),
        if(trim(email, ' ') SIMILAR TO '[^ @]+@[^ @]+\.[^ @]+', NULL, 'email'),
        if(len(phone_digits) >= 7 AND trim(phone_digits, '0') != '', NULL, 'phone'),
        if(birth_date IS NOT NULL, NULL, 'dob'),
        if(registered_on IS NOT NULL, NULL, 'registered_date'),
        if(birth_date > registered_on, 'date_order', NULL)
    ]) AS rule_name
    FROM typed_users
)
WHERE rule_name IS NOT NULL
