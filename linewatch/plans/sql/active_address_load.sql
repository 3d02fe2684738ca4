SELECT device, line_no, name, address, poll_ts AS created_at
FROM active_address_history a
WHERE poll_ts = (SELECT max(poll_ts) FROM good_captures WHERE kind = 'ppp_active' AND device = a.device)
