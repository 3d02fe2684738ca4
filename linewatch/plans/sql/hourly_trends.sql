SELECT itemid, make_timestamp(clock // 3600 * 3600 * 1000000) AS hour_start, count(*) AS samples,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    first(value ORDER BY clock DESC, value DESC) AS last_value
FROM (SELECT DISTINCT * FROM metric_history) GROUP BY ALL
