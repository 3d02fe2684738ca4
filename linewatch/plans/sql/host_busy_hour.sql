WITH hourly AS (
    SELECT vendor, host, subscriber, date_trunc('hour', read_at) AS hour, sum(download_bps) // count(*) AS rate
    FROM download_readings GROUP BY ALL
),
loads AS (SELECT host, hour::DATE AS day, hour, sum(rate) AS total, count(*) AS subscribers FROM hourly GROUP BY ALL)
SELECT host, day, hour AS busy_hour, total::DOUBLE AS load_bps, subscribers,
    avg(total) OVER (PARTITION BY host, day) AS mean_load_bps
FROM loads
QUALIFY row_number() OVER (PARTITION BY host, day ORDER BY total DESC, hour) = 1
