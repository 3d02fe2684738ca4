WITH lit AS (
    SELECT *, epoch(poll_ts - min(poll_ts) OVER ()) / 86400 AS days
    FROM optical_power WHERE direction = 'RX' AND power > -40
)
SELECT device, ent_index, count(*) AS readings, avg(power) AS mean_power, regr_slope(power, days) AS slope_db_per_day,
    avg(power) + regr_slope(power, days) * (max(days) - avg(days)) AS fitted_last
FROM lit GROUP BY ALL HAVING readings >= 12
