WITH stored AS (FROM stored_sessions WHERE vendor = 'mikrotik'),
never_seen AS (FROM stored ANTI JOIN mikrotik_session_history USING (device, login)),
polled AS (
    SELECT device, min(poll_ts) AS first_ts, max(poll_ts) AS last_ts
    FROM router_polls WHERE vendor = 'mikrotik' GROUP BY device
)
SELECT device, status, login, vlan, uptime, mtu, created_at
FROM never_seen WHERE status = 'offline' OR device NOT IN (SELECT device FROM polled)
UNION ALL
SELECT device, 'online', login, vlan, uptime, mtu, poll_ts
FROM mikrotik_session_history JOIN polled USING (device) WHERE poll_ts = last_ts
UNION ALL
SELECT device, 'offline', login, vlan, uptime, mtu, created_at FROM departures_by_name WHERE on_roster
UNION ALL
SELECT device, 'offline', login, vlan, uptime, mtu, first_ts
FROM never_seen JOIN polled USING (device) WHERE status = 'online'
QUALIFY row_number() OVER (PARTITION BY device, login ORDER BY row_id DESC) = 1
