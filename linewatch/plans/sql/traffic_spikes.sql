SELECT vendor, host, subscriber, clock, download_bps,
    count(*) OVER baseline AS baseline_readings, avg(download_bps) OVER baseline AS baseline_mean
FROM download_readings
WINDOW baseline AS (PARTITION BY vendor, host, subscriber ORDER BY clock RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_readings >= 12 AND baseline_mean > 0
    AND download_bps::HUGEINT * baseline_readings > 8 * sum(download_bps) OVER baseline
