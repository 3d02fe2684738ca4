SELECT vendor, host, subscriber,
    max(value) FILTER (metric = 'download_bps') AS download_bps,
    max(value) FILTER (metric = 'upload_bps') AS upload_bps,
    max(value) FILTER (metric = 'usage_3h') AS usage_3h,
    max(value) FILTER (metric = 'usage_24h') AS usage_24h,
    max(value) FILTER (metric = 'usage_7d') AS usage_7d,
    max(value) FILTER (metric = 'usage_15d') AS usage_15d,
    max(value) FILTER (metric = 'usage_30d') AS usage_30d,
    make_timestamp(max(clock) * 1000000) + INTERVAL 3 HOUR AS latest_timestamp
FROM latest_samples JOIN subscriber_items USING (itemid)
GROUP BY ALL
