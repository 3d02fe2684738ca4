WITH head AS (FROM inventory_text WHERE line_no <= 80),
physical AS (
    SELECT *, row_number() OVER (PARTITION BY device, poll_ts, walk ORDER BY line_no) AS ordinal
    FROM head WHERE is_physical
),
aliases AS (
    SELECT device, poll_ts, idx, a.text,
        row_number() OVER (PARTITION BY device, poll_ts ORDER BY p.line_no, a.line_no) AS ordinal
    FROM physical p JOIN head a USING (device, poll_ts, idx) WHERE p.walk = 'name' AND a.walk = 'alias'
)
SELECT device, poll_ts, ordinal::INT AS ordinal, a.idx AS if_index, p.text AS if_name, a.text AS if_alias,
    e.idx AS ent_index, e.text AS ent_name
FROM physical p JOIN aliases a USING (device, poll_ts, ordinal) JOIN physical e USING (device, poll_ts, ordinal)
WHERE p.walk = 'name' AND e.walk = 'entity'
