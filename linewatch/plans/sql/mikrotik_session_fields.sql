WITH listed AS (SELECT * FROM good_lines WHERE kind = 'pppoe_terse' AND regexp_matches(line, '[^[:space:]]')),
pairs AS (
    SELECT device, poll_ts, line_no, unnest(found) AS pair, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(line, '\w+=(?:<[^>]+>|[^[:space:]]+)') AS found FROM listed)
),
settings AS (SELECT *, split_part(pair, '=', 1) AS key, trim(substr(pair, length(key) + 2), '<>') AS value FROM pairs)
SELECT device, poll_ts, line_no,
    regexp_replace(coalesce(arg_max(value, place) FILTER (key = 'name'), ''), '^pppoe-', '') AS login,
    coalesce(arg_max(value, place) FILTER (key = 'interface'), '') AS vlan,
    coalesce(arg_max(value, place) FILTER (key = 'uptime'), '') AS uptime,
    coalesce(arg_max(value, place) FILTER (key = 'mtu'), '') AS mtu,
    coalesce(arg_max(value, place) FILTER (key = 'address'), '') AS mac
FROM listed LEFT JOIN settings USING (device, poll_ts, line_no)
GROUP BY ALL
