SELECT alert_id, item_id, count(value) AS samples, min(value) AS min_value, max(value) AS max_value,
    max(clock) AS last_clock, first(value ORDER BY clock DESC, value DESC) AS last_value
FROM alert_context GROUP BY ALL
