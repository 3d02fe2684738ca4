SELECT * EXCLUDE (vendor, usage_24h) FROM latest_traffic WHERE vendor = 'mikrotik'
