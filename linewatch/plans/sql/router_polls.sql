-- Good session polls: Huawei's need all four walks.
WITH polls AS (
    SELECT 'huawei' AS vendor, device, poll_ts, max(landed_ts) AS landed_ts
    FROM good_captures
    WHERE kind = 'snmp_values' AND target IN (
        '1.3.6.1.4.1.2011.5.2.1.15.1.3', '1.3.6.1.4.1.2011.5.2.1.15.1.15',
        '1.3.6.1.4.1.2011.5.2.1.15.1.11', '1.3.6.1.4.1.2011.5.2.1.16.1.18')
    GROUP BY device, poll_ts HAVING count(*) = 4
    UNION ALL
    SELECT 'mikrotik', device, poll_ts, landed_ts FROM good_captures WHERE kind = 'pppoe_terse'
)
SELECT *, lag(poll_ts) OVER router AS previous_ts, lead(poll_ts) OVER router AS next_ts
FROM polls WINDOW router AS (PARTITION BY vendor, device ORDER BY poll_ts)
