WITH sizes AS (
    SELECT vendor, device, vlan, poll_ts AS last_seen, count(*) AS online_before FROM presence_log GROUP BY ALL
),
incidents AS (
    SELECT vendor, device, vlan, dropped_at, online_before, count(*) AS dropped
    FROM login_drops JOIN sizes USING (vendor, device, vlan, last_seen)
    GROUP BY ALL HAVING dropped >= 3 AND 2 * dropped >= online_before
),
later AS (
    SELECT vendor, device, d.vlan, dropped_at, poll_ts, count(*) AS back
    FROM login_drops d JOIN presence_log USING (vendor, device, login) WHERE poll_ts > dropped_at GROUP BY ALL
)
SELECT vendor, device, vlan, dropped_at, online_before, dropped,
    min(poll_ts) FILTER (2 * back >= dropped) AS recovered_at
FROM incidents LEFT JOIN later USING (vendor, device, vlan, dropped_at) GROUP BY ALL
