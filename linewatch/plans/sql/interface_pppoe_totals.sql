SELECT device, poll_ts, target AS interface, line_no,
    CASE WHEN regexp_full_match(third, '\d{1,18}') THEN third::BIGINT END AS total
FROM (SELECT *, regexp_extract_all(line, '[^[:space:]]+')[3] AS third FROM good_lines)
WHERE kind = 'pppoe_stats' AND contains(line, 'TOTAL')
