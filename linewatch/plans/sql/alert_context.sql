SELECT DISTINCT alert_id, item_id, clock, value
FROM named_alerts LEFT JOIN metric_history ON itemid = item_id AND clock >= fired_at - 3600 AND clock <= fired_at
