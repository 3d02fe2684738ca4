WITH slots AS (
    SELECT alert_id, slot::INT AS slot, fired_at - 3600 + 300 * slot AS slot_clock
    FROM (SELECT *, unnest(range(12)) AS slot FROM named_alerts WHERE item_id IS NOT NULL)
),
points AS (
    SELECT s.*, count(value) AS samples, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM slots s
    LEFT JOIN alert_context c
        ON c.alert_id = s.alert_id AND clock >= slot_clock AND clock < slot_clock + if(slot = 11, 301, 300)
    GROUP BY ALL
)
SELECT *, last_value(mean_value IGNORE NULLS) OVER (PARTITION BY alert_id ORDER BY slot) AS shown_value FROM points
