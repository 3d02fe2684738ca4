WITH owned AS (
    SELECT alert_id, alert_ts, vendor, host, subscriber
    FROM named_alerts LEFT JOIN subscriber_items ON itemid = item_id
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY vendor) = 1
),
timed AS (
    SELECT *,
        (
            SELECT max(poll_ts) FROM router_polls p WHERE p.vendor = o.vendor AND device = host AND poll_ts <= alert_ts
        ) AS polled_at,
        (
            SELECT max(poll_ts) FROM presence_log l
            WHERE l.vendor = o.vendor AND device = host AND login = subscriber AND poll_ts <= alert_ts
        ) AS last_seen
    FROM owned o
)
SELECT alert_id, vendor, host, subscriber,
    CASE
        WHEN vendor IS NULL THEN 'no_subscriber'
        WHEN polled_at IS NULL THEN 'no_poll'
        WHEN last_seen = polled_at THEN 'online'
        WHEN last_seen < polled_at THEN 'offline'
        ELSE 'unseen'
    END AS state,
    polled_at AS poll_ts, last_seen
FROM timed
