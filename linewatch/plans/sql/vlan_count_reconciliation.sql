WITH polls AS (
    SELECT device, poll_ts FROM router_polls JOIN good_captures USING (device, poll_ts)
    WHERE vendor = 'huawei' AND kind = 'snmp_values' AND target = '1.3.6.1.4.1.2011.5.25.40.1.1.13.1.4'
),
listed AS (
    SELECT device, poll_ts, vlan, count(*) AS sessions FROM huawei_session_history WHERE vlan IS NOT NULL GROUP BY ALL
),
counters AS (
    SELECT device, poll_ts, try_cast(split_part(vlan_index, '.', -1) AS INT) AS vlan,
        CASE WHEN count(error) = 0 THEN sum(sessions)::BIGINT END AS reported
    FROM vlan_session_totals WHERE regexp_full_match(split_part(vlan_index, '.', -1), '\d{1,9}') GROUP BY ALL
)
SELECT device, poll_ts, vlan, coalesce(sessions, 0) AS counted, reported, reported - counted AS difference
FROM listed FULL JOIN counters USING (device, poll_ts, vlan) JOIN polls USING (device, poll_ts)
