WITH instants AS (SELECT DISTINCT login, unnest([first_seen, last_seen]) AS since FROM presence_intervals),
pieces AS (SELECT *, lead(since) OVER (PARTITION BY login ORDER BY since) AS until FROM instants),
doubled AS (
    SELECT login, since, until FROM pieces JOIN presence_intervals USING (login)
    WHERE first_seen <= since AND until <= last_seen GROUP BY ALL HAVING count(*) > 1
),
totals AS (SELECT login, sum(epoch_us(until) - epoch_us(since)) // 1000000 AS seconds FROM doubled GROUP BY login)
SELECT login, count(DISTINCT (vendor, device)) AS routers, max(sessions) AS max_sessions,
    coalesce(max(seconds), 0)::BIGINT AS overlap_s
FROM presence_log LEFT JOIN totals USING (login)
GROUP BY login HAVING max_sessions > 1 OR overlap_s > 0
