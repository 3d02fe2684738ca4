SELECT * FROM traffic_summary_mikrotik
UNION ALL BY NAME
SELECT * EXCLUDE (vendor, usage_24h)
FROM stored_traffic ANTI JOIN traffic_summary_mikrotik USING (host, subscriber)
WHERE vendor = 'mikrotik'
