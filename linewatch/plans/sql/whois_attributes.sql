WITH replies AS (SELECT DISTINCT * FROM whois_lines),
pieces AS (
    SELECT *, 'as' AS attribute, line AS piece
    FROM replies WHERE lookup_key LIKE 'AS%' AND NOT contains(line, 'AS Name')
    UNION ALL
    SELECT *, 'owner', split_part(line, ':', 2) FROM replies WHERE contains(line, 'owner:')
    UNION ALL
    SELECT *, 'org_name', split_part(line, ':', 3) FROM replies WHERE contains(line, 'network:Org-Name:')
    UNION ALL
    SELECT *, 'netname', split_part(line, ':', 2) FROM replies WHERE contains(line, 'netname:')
)
SELECT lookup_key, attribute,
    trim(regexp_replace(string_agg(piece, ' ' ORDER BY line_no), '[[:space:]]+', ' ', 'g'), ' ') AS value
FROM pieces GROUP BY ALL HAVING value <> ''
