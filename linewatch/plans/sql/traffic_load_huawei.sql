SELECT * FROM traffic_summary_huawei
UNION ALL BY NAME
SELECT * EXCLUDE (vendor)
FROM stored_traffic ANTI JOIN traffic_summary_huawei USING (host, subscriber)
WHERE vendor = 'huawei'
