WITH samples AS (
    SELECT DISTINCT itemid, host, clock, value
    FROM metric_history JOIN subscriber_items USING (itemid) WHERE metric = 'download_bps'
)
SELECT host, make_timestamp((clock // 900 - back) * 900 * 1000000) AS window_start, count(*) AS samples,
    avg(value) AS mean_bps, max(value) AS peak_bps
FROM (SELECT *, unnest(range(4)) AS back FROM samples) GROUP BY ALL
