-- Each good walk's last answer for a peer; `state` is null if it is unusable.
SELECT device, peer_ip, poll_ts, length(value) = 1 AS is_bare,
    if(value_type = 'INTEGER' AND regexp_full_match(value, '[1-6]|[a-z]+\([1-6]\)'),
        ['idle', 'connect', 'active', 'opensent', 'openconfirm', 'established'][regexp_extract(value, '[1-6]')::INT],
        NULL) AS state
FROM peer_state_oids JOIN bgp_varbinds USING (device, target, oid) JOIN bgp_captures USING (device, poll_ts, target)
WHERE ok AND kind = 'snmp_values'
QUALIFY row_number() OVER (PARTITION BY device, peer_ip, poll_ts ORDER BY line_no DESC) = 1
