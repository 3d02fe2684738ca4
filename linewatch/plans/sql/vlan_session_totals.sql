SELECT device, poll_ts, rest AS vlan_index,
    CASE WHEN value_type = 'INTEGER' AND regexp_full_match(value, '-?\d{1,10}') THEN value::BIGINT END AS sessions,
    CASE WHEN value_type <> 'INTEGER' THEN 'type' WHEN sessions IS NULL THEN 'value' END AS error
FROM good_answers WHERE target = '1.3.6.1.4.1.2011.5.25.40.1.1.13.1.4'
QUALIFY row_number() OVER (PARTITION BY device, poll_ts, rest ORDER BY line_no DESC) = 1
