SELECT device, next_ts AS detected_at, snmp_index, login, coalesce(vlan::VARCHAR, '') AS vlan, poll_ts AS offline_start
FROM huawei_session_history s JOIN router_polls p USING (device, poll_ts)
WHERE vendor = 'huawei' AND next_ts IS NOT NULL AND NOT EXISTS (
    FROM huawei_session_history n WHERE n.device = s.device AND n.poll_ts = p.next_ts AND n.snmp_index = s.snmp_index)
