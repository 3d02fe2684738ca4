WITH seen AS (
    SELECT vendor, device, login, if(bool_or(next_ts IS NULL), 'online', 'offline') AS status,
        max(poll_ts) AS last_seen, arg_max_null(vlan, poll_ts) AS vlan
    FROM presence_log JOIN router_polls USING (vendor, device, poll_ts) GROUP BY ALL
),
dropped AS (SELECT vendor, device, login, count(*) AS drops FROM login_drops GROUP BY ALL),
traffic AS (
    SELECT vendor, host AS device, subscriber AS login,
        arg_max(download_bps, clock) AS download_bps, arg_max(upload_bps, clock) AS upload_bps
    FROM subscriber_rates GROUP BY ALL
)
SELECT vendor, device, login, coalesce(status, 'unseen') AS status, last_seen, vlan, coalesce(drops, 0) AS drops,
    download_bps, upload_bps
FROM seen LEFT JOIN dropped USING (vendor, device, login) FULL JOIN traffic USING (vendor, device, login)
