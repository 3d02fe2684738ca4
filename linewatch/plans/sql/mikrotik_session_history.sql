SELECT * EXCLUDE (mac) FROM mikrotik_session_fields
