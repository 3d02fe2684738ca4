-- The good session polls that no later poll of their router has overtaken.
SELECT vendor, device, poll_ts, lead(poll_ts) OVER (PARTITION BY vendor, device ORDER BY poll_ts) AS next_ts
FROM router_polls p
WHERE NOT EXISTS (
    FROM router_polls q
    WHERE q.vendor = p.vendor AND q.device = p.device AND q.poll_ts > p.poll_ts AND q.landed_ts < p.landed_ts)
