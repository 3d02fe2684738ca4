SELECT device, 'online' AS status, snmp_index, login, coalesce(vlan::VARCHAR, '') AS vlan, poll_ts AS last_seen
FROM huawei_session_history JOIN router_polls USING (device, poll_ts)
WHERE vendor = 'huawei' AND next_ts IS NULL
UNION ALL
SELECT device, 'offline', snmp_index, login, vlan, offline_start
FROM departures_by_index d
WHERE NOT EXISTS (
    FROM huawei_session_history s WHERE s.device = d.device AND s.login = d.login AND s.poll_ts >= d.detected_at)
