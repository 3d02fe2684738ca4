WITH steps AS (
    SELECT *, lag(state) OVER (PARTITION BY device, peer_ip ORDER BY poll_ts) AS earlier
    FROM peer_readings WHERE state IS NOT NULL
),
known AS (
    SELECT device, peer_ip, arg_max(state, poll_ts) AS newest, max(poll_ts) AS polled_at,
        max(poll_ts) FILTER (state IS DISTINCT FROM earlier) AS since,
        count(*) FILTER (earlier = 'established' AND state <> earlier) AS falls
    FROM steps GROUP BY ALL
),
walks AS (
    SELECT device, target, count(*) AS tries, max(poll_ts) FILTER (ok) AS last_good_poll
    FROM bgp_captures WHERE kind = 'snmp_values' GROUP BY ALL
)
SELECT device, peer_ip, coalesce(newest, 'unknown') AS state, since, polled_at, coalesce(falls, 0) AS falls,
    CASE
        WHEN newest IS NOT NULL THEN NULL
        WHEN oid IS NULL THEN 'invalid_address'
        WHEN tries IS NULL THEN 'not_walked'
        WHEN last_good_poll IS NULL THEN 'walks_failed'
        WHEN (device, peer_ip) IN (SELECT (device, peer_ip) FROM peer_readings) THEN 'unusable_answers'
        ELSE 'not_listed'
    END AS reason,
    last_good_poll
FROM peer_state_oids LEFT JOIN known USING (device, peer_ip) LEFT JOIN walks USING (device, target)
