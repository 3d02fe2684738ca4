WITH volumes AS (
    SELECT *, max(clock) OVER () - clock AS age,
        download_bps::HUGEINT * least(coalesce(clock - lag(clock) OVER series, 0), 10800) AS bits
    FROM download_readings
    WINDOW series AS (PARTITION BY vendor, host, subscriber ORDER BY clock)
)
SELECT vendor, host, subscriber,
    sum(if(age < 3 * 3600, bits, 0)) / 8 AS bytes_3h,
    sum(if(age < 86400, bits, 0)) / 8 AS bytes_24h,
    sum(if(age < 7 * 86400, bits, 0)) / 8 AS bytes_7d,
    sum(if(age < 15 * 86400, bits, 0)) / 8 AS bytes_15d,
    sum(if(age < 30 * 86400, bits, 0)) / 8 AS bytes_30d
FROM volumes GROUP BY ALL
