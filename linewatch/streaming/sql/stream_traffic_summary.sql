SELECT * FROM latest_traffic
