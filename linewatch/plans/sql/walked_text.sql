SELECT device, poll_ts, target, line_no, split_part(oid, '.', -1) AS idx, value, trim(value, '"') AS text
FROM snmp_walk_values WHERE value_type = 'STRING' AND starts_with(oid, target || '.')
