WITH answers AS (
    SELECT device, poll_ts, rest AS ent_index, if(ends_with(target, '.32'), 'RX', 'TX') AS direction, value,
        CASE
            WHEN value_type NOT IN ('STRING', 'INTEGER', 'Counter32', 'Counter64', 'Gauge32') THEN 'type'
            WHEN value IS NULL OR NOT regexp_full_match(value, '[+-]?\d{1,20}(\.\d{1,9})?') THEN 'value'
        END AS error
    FROM good_answers
    WHERE target IN ('1.3.6.1.4.1.2011.5.25.31.1.1.3.1.32', '1.3.6.1.4.1.2011.5.25.31.1.1.3.1.33')
    QUALIFY row_number() OVER (PARTITION BY device, poll_ts, target, rest ORDER BY line_no DESC) = 1
),
numbers AS (SELECT *, CASE WHEN error IS NULL THEN value::DECIMAL(30, 9) END AS number FROM answers)
SELECT device, poll_ts, ent_index, direction,
    if(abs(number % 2) = 0.5, trunc(number), round(number))::DOUBLE / 100 AS power, error
FROM numbers
