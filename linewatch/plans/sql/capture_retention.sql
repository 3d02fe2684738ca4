WITH outputs AS (
    SELECT device, poll_ts, kind, target, count(*) AS output_rows
    FROM (
        SELECT device, poll_ts, kind, target FROM (SELECT DISTINCT * FROM capture_lines)
        UNION ALL
        SELECT device, poll_ts, 'snmp_values', target FROM (SELECT DISTINCT * FROM varbinds)
    )
    GROUP BY ALL
),
old AS (SELECT DISTINCT device, poll_ts, kind, target FROM captures WHERE ok AND poll_ts < TIMESTAMP '2025-03-10'),
whole AS (
    SELECT * FROM old
    WHERE kind = 'snmp_values' AND target IN (
            '1.3.6.1.4.1.2011.5.2.1.15.1.3', '1.3.6.1.4.1.2011.5.2.1.15.1.15',
            '1.3.6.1.4.1.2011.5.2.1.15.1.11', '1.3.6.1.4.1.2011.5.2.1.16.1.18')
        OR kind = 'snmp_walk' AND target IN (
            '1.3.6.1.2.1.31.1.1.1.1', '1.3.6.1.2.1.31.1.1.1.18', '1.3.6.1.2.1.47.1.1.1.1.7')
    QUALIFY count(*) OVER (PARTITION BY device, poll_ts, kind) = if(kind = 'snmp_values', 4, 3)
),
baselines AS (
    SELECT *, true AS is_baseline FROM old QUALIFY poll_ts = max(poll_ts) OVER (PARTITION BY device, kind, target)
    UNION
    SELECT *, true FROM whole QUALIFY poll_ts = max(poll_ts) OVER (PARTITION BY device, kind)
)
SELECT device, poll_ts, kind, target,
    CASE WHEN poll_ts >= TIMESTAMP '2025-03-10' OR landed_ts >= TIMESTAMP '2025-03-10' THEN 'recent'
        WHEN is_baseline THEN 'baseline' ELSE 'expired' END AS verdict,
    coalesce(output_rows, 0) AS output_rows
FROM (SELECT DISTINCT * FROM captures) FULL JOIN outputs USING (device, poll_ts, kind, target)
LEFT JOIN baselines USING (device, poll_ts, kind, target)
