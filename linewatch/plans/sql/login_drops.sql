SELECT vendor, device, login, next_ts AS dropped_at, vlan, poll_ts AS last_seen
FROM presence_log l JOIN router_polls p USING (vendor, device, poll_ts)
WHERE next_ts IS NOT NULL AND NOT EXISTS (
    FROM presence_log n
    WHERE n.vendor = l.vendor AND n.device = l.device AND n.login = l.login AND n.poll_ts = p.next_ts)
