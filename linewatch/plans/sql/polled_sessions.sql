SELECT 'huawei' AS vendor, device, poll_ts, snmp_index AS place, login, vlan::VARCHAR AS vlan,
    nullif(connection_time, 0) AS age_s
FROM huawei_session_history
UNION ALL
SELECT 'mikrotik', device, poll_ts, line_no, login, nullif(vlan, ''),
    CASE WHEN regexp_full_match(uptime, '(\d{1,9}w)?(\d{1,9}d)?(\d{1,9}h)?(\d{1,9}m)?(\d{1,9}s)?') THEN
        list_sum([
            part[:-2]::BIGINT * [604800, 86400, 3600, 60, 1][strpos('wdhms', part[-1])]
            FOR part IN regexp_extract_all(uptime, '\d+.')
        ])::BIGINT
    END
FROM mikrotik_session_history
