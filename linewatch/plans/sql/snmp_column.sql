SELECT device, poll_ts, target, rest AS index, value_type, value
FROM good_answers
QUALIFY row_number() OVER (PARTITION BY device, poll_ts, target, rest ORDER BY line_no DESC) = 1
