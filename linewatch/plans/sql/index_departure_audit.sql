WITH compared AS (
    SELECT device, next_ts AS detected_at, login,
        NOT EXISTS (
            FROM huawei_session_history n
            WHERE n.device = s.device AND n.poll_ts = p.next_ts AND n.snmp_index = s.snmp_index
        ) AS index_gone,
        (
            SELECT count(*) FROM huawei_session_history n
            WHERE n.device = s.device AND n.poll_ts = p.next_ts AND n.login = s.login
        ) AS later
    FROM huawei_session_history s JOIN router_polls p USING (device, poll_ts)
    WHERE vendor = 'huawei' AND next_ts IS NOT NULL AND login <> ''
)
SELECT device, detected_at, login, if(later = 0, 'hidden', 'spurious') AS finding,
    count(*) AS sessions_before, later AS sessions_after
FROM compared GROUP BY device, detected_at, login, later HAVING bool_or(index_gone) <> (later = 0)
