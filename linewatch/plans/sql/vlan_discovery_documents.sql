SELECT device, count(line_no) AS entries,
    to_json({'data': coalesce(
        list({'{#SNMPINDEXVLA}': snmp_index_vla, '{#IFALIAS}': if_alias, '{#VLAN}': vlan} ORDER BY v.poll_ts, line_no)
            FILTER (line_no IS NOT NULL),
        [])})::VARCHAR AS document
FROM newest_walks LEFT JOIN vlan_discovery_load v USING (device)
WHERE target = '1.3.6.1.4.1.2011.5.25.40.1.1.13.1.4'
GROUP BY device
