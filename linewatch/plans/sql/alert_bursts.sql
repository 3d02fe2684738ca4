WITH marked AS (
    SELECT *,
        item_text IS NULL OR coalesce(date_sub('second', lag(alert_ts) OVER thread, alert_ts) > 900, true) AS starts
    FROM named_alerts WINDOW thread AS (PARTITION BY chat_id, item_text ORDER BY alert_ts, alert_id)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY chat_id, item_text ORDER BY alert_ts, alert_id) AS burst FROM marked
)
SELECT max(alert_id) FILTER (starts) AS first_alert_id, chat_id, item_text AS item_id, min(alert_ts) AS started_at,
    max(alert_ts) AS ended_at, count(*) AS alert_count, last(title ORDER BY alert_ts, alert_id) AS last_title
FROM numbered GROUP BY chat_id, item_text, burst
