WITH RECURSIVE pairs AS (
    SELECT vendor, device, a.login, b.login AS other
    FROM login_drops a JOIN login_drops b USING (vendor, device, dropped_at, vlan)
    WHERE a.login <> b.login GROUP BY ALL HAVING count(*) >= 3
),
reach AS (
    FROM pairs
    UNION
    SELECT r.vendor, r.device, r.login, p.other
    FROM reach r JOIN pairs p ON p.vendor = r.vendor AND p.device = r.device AND p.login = r.other
)
SELECT vendor, device, login, min(other) AS group_id, count(*) AS group_size, count(is_direct) AS links
FROM reach LEFT JOIN (SELECT *, true AS is_direct FROM pairs) USING (vendor, device, login, other)
GROUP BY ALL
