SELECT vendor, host, subscriber, clock,
    max(value) FILTER (metric = 'download_bps') AS download_bps,
    max(value) FILTER (metric = 'upload_bps') AS upload_bps
FROM metric_history JOIN subscriber_items USING (itemid)
WHERE metric IN ('download_bps', 'upload_bps')
GROUP BY ALL
