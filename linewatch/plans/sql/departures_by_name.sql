SELECT device, next_ts AS created_at, login, vlan, uptime, mtu,
    NOT EXISTS (
        FROM mikrotik_session_history n WHERE n.device = s.device AND n.poll_ts > p.next_ts AND n.login = s.login
    ) AS on_roster
FROM mikrotik_session_history s JOIN router_polls p USING (device, poll_ts)
WHERE vendor = 'mikrotik' AND next_ts IS NOT NULL AND NOT EXISTS (
    FROM mikrotik_session_history n WHERE n.device = s.device AND n.poll_ts = p.next_ts AND n.login = s.login)
QUALIFY row_number() OVER (PARTITION BY device, poll_ts, login ORDER BY line_no DESC) = 1
