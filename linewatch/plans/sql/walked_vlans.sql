SELECT device, poll_ts, target, line_no, array_to_string(arcs[-3:], '.') AS vlan_index
FROM (SELECT *, string_split(oid, '.') AS arcs FROM snmp_walk_values)
WHERE target = '1.3.6.1.4.1.2011.5.25.40.1.1.13.1.4' AND len(arcs) >= 4
