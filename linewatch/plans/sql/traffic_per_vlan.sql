WITH per_subscriber AS (
    SELECT r.vendor, r.host, l.vlan, date_trunc('hour', read_at) AS hour_start, subscriber,
        count(*) AS readings, avg(download_bps) AS rate
    FROM download_readings r
    ASOF LEFT JOIN router_polls p ON p.vendor = r.vendor AND p.device = r.host AND r.read_at >= p.poll_ts
    LEFT JOIN presence_log l ON l.vendor = r.vendor AND l.device = r.host AND l.login = r.subscriber
        AND l.poll_ts = p.poll_ts AND r.read_at < l.poll_ts + INTERVAL 7201 SECOND
    GROUP BY ALL
)
SELECT vendor, host, vlan, hour_start, sum(readings)::BIGINT AS readings, count(*) AS subscribers, sum(rate) AS load_bps
FROM per_subscriber GROUP BY ALL
