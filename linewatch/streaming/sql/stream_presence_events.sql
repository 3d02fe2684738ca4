SELECT vendor, device, login, poll_ts AS event_ts, 'up' AS event, vlan
FROM presence_log
SEMI JOIN (SELECT *, first_seen AS poll_ts FROM presence_intervals) USING (vendor, device, login, poll_ts)
UNION ALL
SELECT vendor, device, login, dropped_at, 'down', vlan FROM login_drops
