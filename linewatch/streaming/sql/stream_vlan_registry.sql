SELECT device, vlan_index, min(poll_ts) AS first_seen, max(poll_ts) AS last_seen, count(*) AS polls,
    arg_max(sessions, poll_ts) AS sessions, max(sessions) AS peak_sessions,
    EXISTS (FROM vlan_allow_list a WHERE a.device = t.device AND a.vlan_index = t.vlan_index) AS monitored
FROM vlan_session_totals t GROUP BY device, vlan_index
