WITH logins AS (
    SELECT vendor, device, login, min(poll_ts) AS first_seen, list(poll_ts) AS seen FROM presence_log GROUP BY ALL
),
states AS (
    SELECT vendor, device, poll_ts, list_contains(seen, poll_ts) AS is_on,
        coalesce(list_contains(seen, previous_ts), false) AS was_on, first_seen < poll_ts AS is_known
    FROM router_polls LEFT JOIN logins USING (vendor, device)
)
SELECT vendor, device, poll_ts, count(*) FILTER (is_on) AS online,
    count(*) FILTER (is_on AND NOT is_known) AS first_time,
    count(*) FILTER (is_on AND is_known AND NOT was_on) AS returned,
    count(*) FILTER (was_on AND NOT is_on) AS dropped,
    count(*) FILTER (is_known AND NOT is_on) AS offline
FROM states GROUP BY ALL
