WITH sessions AS (FROM huawei_session_history JOIN timely_polls USING (device, poll_ts) WHERE vendor = 'huawei')
SELECT device, if(next_ts IS NULL, 'online', 'offline') AS status, snmp_index, login,
    coalesce(vlan::VARCHAR, '') AS vlan, poll_ts AS last_seen
FROM sessions s
WHERE NOT EXISTS (FROM sessions n WHERE n.device = s.device AND n.poll_ts = s.next_ts AND n.snmp_index = s.snmp_index)
    AND NOT EXISTS (FROM sessions n WHERE n.device = s.device AND n.poll_ts >= s.next_ts AND n.login = s.login)
