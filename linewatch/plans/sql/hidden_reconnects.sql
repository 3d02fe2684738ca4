SELECT vendor, device, login, l.poll_ts, previous_ts, l.age_s, l.poll_ts - to_seconds(l.age_s) AS started_at
FROM presence_log l
JOIN router_polls USING (vendor, device, poll_ts)
JOIN (SELECT vendor, device, login, poll_ts AS previous_ts FROM presence_log WHERE sessions = 1)
    USING (vendor, device, login, previous_ts)
WHERE l.sessions = 1 AND l.age_s < date_sub('second', previous_ts, l.poll_ts)
