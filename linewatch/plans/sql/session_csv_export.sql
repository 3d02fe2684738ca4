SELECT device, snmp_index, login, ip_address, vlan, connection_time
FROM huawei_session_text JOIN router_polls USING (device, poll_ts)
WHERE vendor = 'huawei' AND next_ts IS NULL
