SELECT address, count(DISTINCT (a.vendor, a.device, a.login, a.first_seen)) AS leases,
    count(DISTINCT a.login) AS logins, count(DISTINCT (a.vendor, a.device)) AS routers,
    min(greatest(a.first_seen, b.first_seen)) AS first_conflict, max(least(a.last_seen, b.last_seen)) AS last_conflict
FROM address_lease_history a JOIN address_lease_history b USING (address)
WHERE a.login <> b.login AND a.first_seen <= b.last_seen AND b.first_seen <= a.last_seen
GROUP BY address
