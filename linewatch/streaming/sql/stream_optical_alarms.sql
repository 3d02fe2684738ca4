WITH received AS (FROM optical_power WHERE direction = 'RX' AND power IS NOT NULL),
switches AS (
    SELECT device, ent_index, poll_ts, power < -27 AS raises FROM received WHERE power < -27 OR power >= -25
    QUALIFY raises <> lag(raises, 1, false) OVER (PARTITION BY device, ent_index ORDER BY poll_ts)
),
alarms AS (
    SELECT device, ent_index, poll_ts AS raised_at,
        lead(poll_ts) OVER (PARTITION BY device, ent_index ORDER BY poll_ts) AS cleared_at
    FROM switches QUALIFY raises
)
SELECT device, ent_index, raised_at, cleared_at, count(*) AS readings, min(power) AS min_power
FROM alarms JOIN received USING (device, ent_index)
WHERE poll_ts >= raised_at AND (cleared_at IS NULL OR poll_ts < cleared_at)
GROUP BY ALL
