SELECT row_id, vendor, device, login, vlan, created_at AS offline_start,
    EXISTS (
        FROM stored_sessions o
        WHERE o.status = 'online' AND o.vendor = r.vendor AND o.device = r.device AND o.login = r.login
    ) AS purged
FROM stored_sessions r WHERE status = 'offline'
