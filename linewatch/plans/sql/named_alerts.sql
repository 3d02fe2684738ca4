SELECT DISTINCT *, nullif(regexp_extract(message, 'Item ID:[[:space:]]*(\d+)', 1), '') AS item_text,
    try_cast(item_text AS BIGINT) AS item_id, floor(epoch(alert_ts))::BIGINT AS fired_at
FROM alerts
