WITH walks AS (FROM newest_walks WHERE target = '1.3.6.1.4.1.2011.5.25.40.1.1.13.1.4'),
present AS (SELECT DISTINCT device, vlan_index, true AS in_walk FROM walked_vlans JOIN walks USING (device, poll_ts)),
listed AS (SELECT device, vlan_index, count(*) AS entries FROM vlan_allow_list GROUP BY ALL)
SELECT device, vlan_index,
    CASE
        WHEN in_walk AND entries > 0 THEN 'monitored'
        WHEN in_walk THEN 'unmonitored'
        WHEN device IN (SELECT device FROM walks) THEN 'missing'
        ELSE 'unpolled'
    END AS status,
    coalesce(entries, 0) AS list_entries
FROM present FULL JOIN listed USING (device, vlan_index)
