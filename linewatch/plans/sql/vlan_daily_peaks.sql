WITH days AS (
    SELECT device, vlan_index, poll_ts::DATE AS day, count(*) AS readings, min(sessions) AS min_sessions,
        max(sessions) AS peak_sessions, avg(sessions) AS mean_sessions,
        first(poll_ts ORDER BY sessions DESC, poll_ts) AS peak_at
    FROM vlan_session_totals WHERE sessions IS NOT NULL GROUP BY ALL
)
SELECT d.*, d.peak_sessions - b.peak_sessions AS peak_change
FROM days d LEFT JOIN days b ON b.device = d.device AND b.vlan_index = d.vlan_index AND b.day = d.day - 1
