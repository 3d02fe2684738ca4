SELECT device, poll_ts, snmp_index, login, ip_address,
    CASE WHEN regexp_full_match(vlan, '\d{1,9}') THEN vlan::INT END AS vlan,
    CASE
        WHEN connection_time = '' THEN 0
        WHEN regexp_full_match(connection_time, '\d{1,18}') THEN connection_time::BIGINT
    END AS connection_time
FROM huawei_session_text
