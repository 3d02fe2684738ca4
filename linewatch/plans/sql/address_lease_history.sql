WITH polls AS (
    SELECT vendor, device, poll_ts FROM router_polls WHERE vendor = 'huawei'
    UNION
    SELECT 'mikrotik', device, poll_ts FROM good_captures WHERE kind = 'ppp_active'
),
listed AS (
    SELECT 'huawei' AS vendor, device, poll_ts, ip_address AS address, login FROM huawei_session_history
    UNION
    SELECT 'mikrotik', device, poll_ts, address, name FROM active_address_history
),
held AS (
    FROM listed WHERE login <> '' AND address <> '0.0.0.0' AND regexp_full_match(address, '(\d{1,3}\.){3}\d{1,3}')
),
not_held AS (
    SELECT vendor, device, poll_ts, address, login
    FROM (SELECT DISTINCT vendor, device, address, login FROM held) JOIN polls USING (vendor, device)
    EXCEPT
    FROM held
)
SELECT h.vendor, h.device, h.address, h.login, min(h.poll_ts) AS first_seen, max(h.poll_ts) AS last_seen,
    count(*) AS polls, n.poll_ts AS released_at
FROM held h
ASOF LEFT JOIN not_held n
    ON n.vendor = h.vendor AND n.device = h.device AND n.address = h.address AND n.login = h.login
    AND h.poll_ts < n.poll_ts
GROUP BY ALL
