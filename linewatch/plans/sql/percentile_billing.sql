WITH months AS (
    SELECT vendor, host, subscriber, date_trunc('month', make_timestamp(clock * 1000000))::DATE AS month,
        count(download_bps) AS download_readings, count(upload_bps) AS upload_readings,
        list(download_bps ORDER BY download_bps NULLS LAST) AS downloads,
        list(upload_bps ORDER BY upload_bps NULLS LAST) AS uploads
    FROM subscriber_rates GROUP BY ALL
)
SELECT * EXCLUDE (downloads, uploads),
    downloads[(95 * download_readings + 99) // 100] AS download_p95,
    uploads[(95 * upload_readings + 99) // 100] AS upload_p95,
    greatest(download_p95, upload_p95) AS billable_bps
FROM months
