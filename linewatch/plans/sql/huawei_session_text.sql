WITH answers AS (
    SELECT device, poll_ts, target, try_cast(split_part(oid, '.', -1) AS INT) AS snmp_index, coalesce(value, '') AS text
    FROM good_answers JOIN router_polls USING (device, poll_ts)
    WHERE vendor = 'huawei' AND regexp_full_match(split_part(oid, '.', -1), '\d{1,9}')
    QUALIFY row_number() OVER (PARTITION BY device, poll_ts, target, snmp_index ORDER BY line_no DESC) = 1
)
SELECT device, poll_ts, snmp_index,
    max(text) FILTER (target = '1.3.6.1.4.1.2011.5.2.1.15.1.3') AS login,
    coalesce(max(text) FILTER (target = '1.3.6.1.4.1.2011.5.2.1.15.1.15'), '') AS ip_address,
    coalesce(max(text) FILTER (target = '1.3.6.1.4.1.2011.5.2.1.15.1.11'), '') AS vlan,
    coalesce(max(text) FILTER (target = '1.3.6.1.4.1.2011.5.2.1.16.1.18'), '') AS connection_time
FROM answers GROUP BY ALL HAVING login IS NOT NULL
