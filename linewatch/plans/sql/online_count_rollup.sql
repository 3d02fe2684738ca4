SELECT
    CASE grouping(vendor, device, vlan)
        WHEN 0 THEN 'vlan' WHEN 1 THEN 'router' WHEN 3 THEN 'vendor' ELSE 'network'
    END AS level,
    vendor, device, vlan, coalesce(sum(sessions), 0)::BIGINT AS sessions, count(DISTINCT login) AS logins
FROM presence_log JOIN router_polls USING (vendor, device, poll_ts)
WHERE next_ts IS NULL
GROUP BY ROLLUP (vendor, device, vlan)
