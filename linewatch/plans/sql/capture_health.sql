WITH outputs AS (
    SELECT device, poll_ts, kind, target, true AS has_output FROM capture_lines
    UNION
    SELECT device, poll_ts, 'snmp_values', target, true FROM varbinds
)
SELECT device, kind, count(*) FILTER (ok) AS good, count(*) FILTER (NOT ok) AS failed,
    count(landed_ts) FILTER (ok IS NULL) AS undecided, count(*) FILTER (landed_ts IS NULL) AS unlisted,
    count(*) FILTER (ok AND has_output IS NULL) AS empty_good,
    count(*) FILTER (date_sub('second', poll_ts, landed_ts) > 600) AS late, max(poll_ts) FILTER (ok) AS last_good_ts
FROM (SELECT DISTINCT * FROM captures) FULL JOIN outputs USING (device, poll_ts, kind, target)
GROUP BY ALL
