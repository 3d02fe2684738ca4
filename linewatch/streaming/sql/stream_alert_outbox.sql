SELECT alert_id, if(coalesce(number, '') = '', 'hold', 'send') AS route, * EXCLUDE (alert_id) FROM alert_payloads
