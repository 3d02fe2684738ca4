WITH successes AS (SELECT alert_id, attempt_ts FROM gateway_replies WHERE status_code = 200),
failed AS (
    SELECT DISTINCT alert_id, attempt, attempt_ts,
        (SELECT min(attempt_ts) FROM successes WHERE successes.attempt_ts > reply.attempt_ts) AS restored_at
    FROM gateway_replies reply WHERE attempt_ts NOT IN (SELECT attempt_ts FROM successes)
),
in_outages AS (
    SELECT alert_id, restored_at, min(attempt_ts) OVER stretch AS started_at
    FROM failed WINDOW stretch AS (PARTITION BY restored_at)
    QUALIFY count(DISTINCT alert_id) OVER stretch >= 3
        AND max(attempt_ts) OVER stretch >= min(attempt_ts) OVER stretch + INTERVAL 600 SECONDS
)
SELECT started_at, restored_at, chat_id, count(*) AS failures, count(DISTINCT alert_id) AS alert_count,
    count(DISTINCT alert_id) FILTER (alert_id NOT IN (SELECT alert_id FROM successes)) AS undelivered
FROM in_outages LEFT JOIN (SELECT DISTINCT alert_id, chat_id FROM alerts) USING (alert_id)
GROUP BY started_at, restored_at, chat_id
