SELECT d.vendor, d.device, d.login, dropped_at, d.vlan, r.poll_ts AS returned_at, r.device AS returned_device,
    date_sub('second', dropped_at, r.poll_ts) AS outage_s
FROM login_drops d LEFT JOIN presence_log r ON r.login = d.login AND r.poll_ts >= dropped_at
QUALIFY row_number() OVER (PARTITION BY d.vendor, d.device, d.login, dropped_at ORDER BY r.poll_ts, r.device) = 1
