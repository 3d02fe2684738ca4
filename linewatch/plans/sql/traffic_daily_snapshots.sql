WITH dated AS (SELECT *, clock // 86400 AS day_no FROM subscriber_rates),
calendar AS (
    SELECT vendor, host, subscriber, unnest(generate_series(min(day_no), (SELECT max(day_no) FROM dated))) AS as_of
    FROM dated GROUP BY vendor, host, subscriber
)
SELECT vendor, host, subscriber, DATE '1970-01-01' + as_of::INT AS day,
    arg_max(download_bps, clock) AS download_bps,
    arg_max(upload_bps, clock) AS upload_bps,
    max(clock) AS last_clock,
    count(*) FILTER (day_no = as_of) AS new_rows
FROM calendar JOIN dated USING (vendor, host, subscriber)
WHERE day_no <= as_of
GROUP BY ALL
