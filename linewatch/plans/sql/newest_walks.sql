SELECT device, target, max(poll_ts) AS poll_ts FROM good_captures WHERE kind = 'snmp_walk' GROUP BY ALL
