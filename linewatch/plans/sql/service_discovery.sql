WITH joined AS (
    SELECT *, replace(split_part(line, '=', 2) || ' ' || split_part(line, '=', 3), ' interface ', ';') AS fields
    FROM good_lines
    WHERE kind = 'pppoe_servers' AND contains(line, 'service-name') AND NOT regexp_matches(line, '(^|\W)[XI|](\W|$)')
),
entries AS (
    SELECT *, regexp_replace(split_part(regexp_replace(fields, '[^ -~]', '', 'g'), ' max', 1), '[ "]', '', 'g') AS entry
    FROM joined WHERE entry <> ''
)
SELECT device, poll_ts, (row_number() OVER (PARTITION BY device, poll_ts ORDER BY line_no))::INT AS ordinal,
    split_part(entry, ';', 1) AS service, split_part(entry, ';', 2) AS interface
FROM entries QUALIFY interface <> ''
