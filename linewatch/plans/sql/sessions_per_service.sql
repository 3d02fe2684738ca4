WITH polls AS (
    SELECT device, poll_ts, (
        SELECT max(poll_ts) FROM good_captures s
        WHERE s.kind = 'pppoe_servers' AND s.device = t.device AND s.poll_ts <= t.poll_ts
    ) AS listed_at
    FROM good_captures t WHERE kind = 'pppoe_terse'
),
services AS (
    SELECT DISTINCT p.device, p.poll_ts, service
    FROM polls p JOIN service_discovery s ON s.device = p.device AND s.poll_ts = listed_at WHERE service <> ''
),
labelled AS (
    SELECT device, poll_ts, replace(regexp_extract_all(line, '[^[:space:]]+')[5], 'service=', '') AS label
    FROM good_lines WHERE kind = 'pppoe_terse'
)
SELECT device, poll_ts, service,
    count(*) FILTER (
        CASE WHEN contains(label, service)
        THEN regexp_matches(label, '(^|\W)' || regexp_escape(service) || '(\W|$)') END
    ) AS sessions,
    count(*) FILTER (label = service) AS exact_sessions
FROM services LEFT JOIN labelled USING (device, poll_ts) GROUP BY ALL
