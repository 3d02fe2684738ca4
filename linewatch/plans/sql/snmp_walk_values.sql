WITH halves AS (
    SELECT *, split_part(line, ' = ', 1) AS name,
        trim(substr(line, strpos(line, ' = ') + 3), E' \t\n\f\r' || chr(11)) AS answer
    FROM good_lines WHERE kind = 'snmp_walk' AND contains(line, ' = ')
)
SELECT device, poll_ts, target, line_no, regexp_replace(regexp_replace(name, '^\.', ''), '^iso', '1') AS oid,
    if(answer = '""', 'STRING', split_part(answer, ':', 1)) AS value_type,
    regexp_replace(answer, '^[^:]*:[[:space:]]*', '') AS value
FROM halves
WHERE regexp_full_match(name, '(\.|iso\.)?\d+(\.\d+)*') AND (answer = '""' OR regexp_matches(answer, '^[A-Za-z0-9-]+:'))
