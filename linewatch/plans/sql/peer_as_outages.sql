WITH readings AS (
    SELECT DISTINCT asn, device, peer_ip, poll_ts, state FROM peer_readings JOIN bgp_peers USING (device, peer_ip)
    WHERE state IS NOT NULL AND is_bare AND asn IS NOT NULL
),
states AS (
    SELECT asn, instant, device, peer_ip, arg_max(state, poll_ts) AS state
    FROM (SELECT DISTINCT asn, poll_ts AS instant FROM readings) JOIN readings USING (asn)
    WHERE poll_ts <= instant GROUP BY ALL
),
instants AS (
    SELECT asn, instant, bool_or(state = 'established') AS reachable, count(*) AS sessions,
        count(DISTINCT device) AS routers
    FROM states GROUP BY ALL
),
steps AS (
    SELECT *, lag(reachable) OVER (PARTITION BY asn ORDER BY instant) AS was_reachable,
        min(if(reachable, instant, NULL)) OVER (PARTITION BY asn ORDER BY instant DESC) AS restored_at
    FROM instants
)
SELECT asn, instant AS lost_at, restored_at, (epoch_us(restored_at) - epoch_us(instant)) // 1000000 AS outage_s,
    sessions, routers
FROM steps WHERE was_reachable AND NOT reachable
