WITH daily AS (
    SELECT host, read_at::DATE AS day, vendor, subscriber, count(*) AS readings,
        (sum(download_bps) // count(*))::BIGINT AS mean_bps, max(download_bps) AS peak_bps
    FROM download_readings GROUP BY ALL
)
SELECT host, day, (row_number() OVER (PARTITION BY host, day ORDER BY mean_bps DESC, subscriber, vendor))::INT AS place,
    vendor, subscriber, readings, mean_bps, peak_bps,
    mean_bps / nullif(sum(mean_bps) OVER (PARTITION BY host, day), 0) AS share
FROM daily
QUALIFY place <= 10
