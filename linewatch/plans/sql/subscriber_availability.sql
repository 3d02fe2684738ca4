WITH observed AS (
    SELECT vendor, device, login, poll_ts
    FROM (SELECT vendor, device, login, min(poll_ts) AS first_seen FROM presence_log GROUP BY ALL)
    JOIN router_polls USING (vendor, device) WHERE poll_ts >= first_seen
)
SELECT vendor, device, login, poll_ts::DATE AS day, count(*) AS polls, count(sessions) AS online_polls,
    count(sessions) / count(*) AS availability, count(dropped_at) AS drops
FROM observed
LEFT JOIN presence_log USING (vendor, device, login, poll_ts)
LEFT JOIN (SELECT *, dropped_at AS poll_ts FROM login_drops) USING (vendor, device, login, poll_ts)
GROUP BY ALL
