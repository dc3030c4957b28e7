-- The accounts whose last update is new or differs from the stored row.
SELECT
    id,
    if(stored.id IS NULL, 'insert', 'update') AS change_type,
    concat_ws(
        ',',
        if(sent.first_name IS DISTINCT FROM stored.first_name, 'first_name', NULL),
        if(sent.last_name IS DISTINCT FROM stored.last_name, 'last_name', NULL),
        if(sent.gender IS DISTINCT FROM stored.gender, 'gender', NULL),
        if(sent.address IS DISTINCT FROM stored.address, 'address', NULL),
        if(sent.post_code IS DISTINCT FROM stored.post_code, 'post_code', NULL),
        if(sent.email IS DISTINCT FROM stored.email, 'email', NULL),
        if(sent.username IS DISTINCT FROM stored.username, 'username', NULL),
        if(sent.dob IS DISTINCT FROM stored.dob, 'dob', NULL),
        if(sent.registered_date IS DISTINCT FROM stored.registered_date, 'registered_date', NULL),
        if(sent.phone IS DISTINCT FROM stored.phone, 'phone', NULL),
        if(sent.picture IS DISTINCT FROM stored.picture, 'picture', NULL)
    ) AS changed_fields,
    msg_partition,
    msg_offset
FROM last_updates AS sent
LEFT JOIN stored_users AS stored USING (id)
WHERE change_type = 'insert' OR changed_fields != ''
