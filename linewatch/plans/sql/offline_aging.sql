WITH state AS (
    SELECT 'huawei' AS vendor, device, status, login, created_at FROM session_sync_huawei
    UNION ALL
    SELECT 'mikrotik', device, status, login, created_at FROM session_sync_mikrotik
),
logins AS (
    SELECT vendor, device, login, max(created_at) AS since
    FROM state WHERE login <> '' GROUP BY ALL HAVING bool_and(status = 'offline')
),
aged AS (SELECT *, epoch((SELECT max(poll_ts) FROM captures) - since) / 86400 AS days FROM logins)
SELECT vendor, device, count(*) AS gone, count(*) FILTER (days < 1) AS under_1d,
    count(*) FILTER (days >= 1 AND days < 7) AS under_7d, count(*) FILTER (days >= 7 AND days < 30) AS under_30d,
    count(*) FILTER (days >= 30) AS older, min(since) AS oldest_since
FROM aged GROUP BY ALL
