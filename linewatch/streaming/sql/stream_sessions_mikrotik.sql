WITH polls AS (FROM timely_polls WHERE vendor = 'mikrotik'),
sessions AS (FROM mikrotik_session_history JOIN polls USING (device, poll_ts)),
never_seen AS (FROM stored_sessions s ANTI JOIN sessions USING (device, login) WHERE s.vendor = 'mikrotik')
SELECT device, status, login, vlan, uptime, mtu, created_at
FROM never_seen WHERE status = 'offline' OR device NOT IN (SELECT device FROM polls)
UNION ALL
SELECT device, 'online', login, vlan, uptime, mtu, poll_ts FROM sessions WHERE next_ts IS NULL
UNION ALL
SELECT device, 'offline', login, vlan, uptime, mtu, next_ts FROM sessions
QUALIFY row_number() OVER (PARTITION BY device, login ORDER BY poll_ts DESC, line_no DESC) = 1 AND next_ts IS NOT NULL
UNION ALL
SELECT device, 'offline', login, vlan, uptime, mtu, poll_ts
FROM never_seen JOIN polls USING (device) WHERE status = 'online'
QUALIFY row_number() OVER (PARTITION BY device, login ORDER BY poll_ts, row_id DESC) = 1
