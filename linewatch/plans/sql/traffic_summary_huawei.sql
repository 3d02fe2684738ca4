SELECT * EXCLUDE (vendor) FROM latest_traffic WHERE vendor = 'huawei'
