-- The stored users, ready for analysis.
SELECT
    id, first_name, last_name, gender_key AS gender, email_key AS email, username_key AS username,
    birth_date, registered_on, age, street, city, state, country, post_code
FROM typed_users
