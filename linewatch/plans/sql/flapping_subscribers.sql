WITH windows AS (
    SELECT vendor, device, login, d.dropped_at, count(*) AS recent
    FROM login_drops d JOIN login_drops e USING (vendor, device, login)
    WHERE e.dropped_at > d.dropped_at - INTERVAL 6 HOUR AND e.dropped_at <= d.dropped_at
    GROUP BY ALL
),
peaks AS (
    SELECT vendor, device, login, max(recent) AS peak_drops,
        first(dropped_at ORDER BY recent DESC, dropped_at) AS peak_at, count(*) AS total_drops
    FROM windows GROUP BY ALL HAVING peak_drops >= 2
)
SELECT vendor, device,
    (row_number() OVER (PARTITION BY vendor, device ORDER BY peak_drops DESC, total_drops DESC, login))::INT AS place,
    login, peak_drops, peak_at, total_drops
FROM peaks QUALIFY place <= 10
