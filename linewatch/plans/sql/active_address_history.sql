SELECT device, poll_ts, line_no, tokens[3] AS name, tokens[-1] AS address
FROM (SELECT *, regexp_extract_all(line, '[^[:space:]]+') AS tokens FROM good_lines WHERE kind = 'ppp_active')
WHERE len(tokens) >= 5 AND NOT regexp_matches(line, '^(Flags|Columns|#)')
