WITH monitored AS (
    SELECT *, (
        SELECT max(poll_ts) FROM good_captures f
        WHERE kind = 'description_file' AND f.device = v.device AND f.poll_ts <= v.poll_ts
    ) AS file_ts
    FROM walked_vlans v SEMI JOIN vlan_allow_list USING (device, vlan_index)
)
SELECT v.device, v.poll_ts, line_no, vlan_index AS snmp_index_vla, '"' || coalesce(description, '') || '"' AS if_alias,
    split_part(vlan_index, '.', 3) AS vlan
FROM monitored v
LEFT JOIN description_lookup d
    ON d.device = v.device AND d.poll_ts = file_ts AND d.if_index = split_part(vlan_index, '.', 1)
