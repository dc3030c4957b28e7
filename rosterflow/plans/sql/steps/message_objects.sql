-- Each message as text, and the JSON object that it starts with, if any.
WITH decoded AS (
    SELECT *, coalesce(try(decode(msg_value)), array_to_string([
        coalesce(try(decode(unhex(bytes))), chr(65533))
        FOR bytes IN regexp_extract_all(hex(msg_value), '[CD].[89AB].|E.(?:[89AB].){1,2}|F.(?:[89AB].){1,3}|..')
    ], '')) AS payload
    FROM user_log
),
requoted AS (
    SELECT *, string_split(array_to_string([
        if(len(token) > 1 AND token[1] = chr(39),
           '"' || replace(replace(replace(token[2:-2], '\' || chr(39), chr(39)), '\"', '"'), '"', '\"') || '"',
           token)
        FOR token IN regexp_extract_all(payload, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|.$$)
    ], ''), '}') AS pieces
    FROM decoded
)
SELECT * EXCLUDE (pieces), [
    beginning
    FOR beginning IN [array_to_string(pieces[:n], '}') || '}' FOR n IN range(1, len(pieces))]
    IF json_valid(beginning)
        AND NOT regexp_matches(regexp_replace(beginning, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')
][1] AS document
FROM requoted
