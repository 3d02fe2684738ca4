SELECT vendor, device, poll_ts, login, count(*) AS sessions,
    arg_max_null(vlan, place) AS vlan, arg_max_null(age_s, place) AS age_s
FROM polled_sessions WHERE login <> '' GROUP BY ALL
