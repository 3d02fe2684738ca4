WITH RECURSIVE uses AS (
    SELECT DISTINCT login, lower(mac) AS mac FROM mikrotik_session_fields
    WHERE login <> '' AND regexp_full_match(mac, '([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}')
),
reach AS (
    SELECT login, login AS other FROM uses
    UNION
    SELECT r.login, b.login FROM reach r JOIN uses a ON a.login = r.other JOIN uses b ON b.mac = a.mac
)
SELECT r.login, min(other) AS group_id, count(DISTINCT other) AS group_logins, count(DISTINCT mac) AS group_macs
FROM reach r JOIN uses u ON u.login = r.other GROUP BY r.login
