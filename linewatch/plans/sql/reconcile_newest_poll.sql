WITH newest AS (FROM router_polls WHERE next_ts IS NULL),
polled AS (FROM polled_sessions SEMI JOIN newest USING (vendor, device, poll_ts)),
stored AS (FROM stored_sessions SEMI JOIN newest USING (vendor, device)),
holders AS (
    FROM stored WHERE status = 'online'
    QUALIFY row_number() OVER (PARTITION BY vendor, device, snmp_index ORDER BY row_id DESC) = 1
),
marks AS (
    SELECT vendor, device, login, status AS mark FROM stored
    UNION ALL
    SELECT vendor, device, login, 'polled' FROM polled
    UNION ALL
    SELECT vendor, device, login, 'index gone' FROM holders h
    WHERE NOT EXISTS (FROM polled p WHERE p.vendor = h.vendor AND p.device = h.device AND p.place = h.snmp_index)
),
counts AS (
    SELECT vendor, device, login, count(*) FILTER (mark = 'online') AS online_before,
        count(*) FILTER (mark = 'offline') AS offline_before, count(*) FILTER (mark = 'polled') AS online_after,
        count(*) FILTER (mark = 'index gone') AS indexes_gone
    FROM marks GROUP BY ALL
)
SELECT vendor, device, login, online_before, offline_before,
    if(vendor = 'huawei', indexes_gone, (online_before > 0 AND online_after = 0)::BIGINT) AS departures,
    online_after, if(online_after > 0, 0, offline_before + departures) AS offline_after
FROM counts
