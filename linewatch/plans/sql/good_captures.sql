SELECT DISTINCT device, poll_ts, kind, target, landed_ts FROM captures WHERE ok
