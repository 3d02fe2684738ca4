-- The sightings of one run are those that the same drop, or none, follows.
SELECT l.vendor, l.device, l.login, min(poll_ts) AS first_seen, max(poll_ts) AS last_seen, count(*) AS polls,
    dropped_at AS ended_at
FROM presence_log l
ASOF LEFT JOIN login_drops d
    ON d.vendor = l.vendor AND d.device = l.device AND d.login = l.login AND l.poll_ts < d.dropped_at
GROUP BY ALL
