WITH stored AS (FROM stored_sessions WHERE vendor = 'huawei'),
polled AS (
    SELECT device, min(poll_ts) AS first_ts, max(poll_ts) AS last_ts
    FROM router_polls WHERE vendor = 'huawei' GROUP BY device
),
was_online AS (
    FROM stored WHERE status = 'online'
    QUALIFY row_number() OVER (PARTITION BY device, snmp_index ORDER BY row_id DESC) = 1
)
SELECT device, status, snmp_index, login, ip_address, vlan, connection_time, created_at
FROM stored WHERE status = 'offline' OR device NOT IN (SELECT device FROM polled)
UNION ALL
SELECT device, 'online', snmp_index, login, ip_address, vlan::VARCHAR, connection_time, poll_ts
FROM huawei_session_history JOIN polled USING (device) WHERE poll_ts = last_ts
UNION ALL
SELECT device, 'offline', NULL, login, NULL, coalesce(vlan, ''), NULL, created_at
FROM was_online s JOIN polled USING (device)
WHERE NOT EXISTS (
    FROM huawei_session_history n WHERE n.device = s.device AND n.poll_ts = first_ts AND n.snmp_index = s.snmp_index)
UNION ALL
SELECT device, 'offline', NULL, login, NULL, vlan, NULL, offline_start FROM departures_by_index
