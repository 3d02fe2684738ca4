WITH answers AS (
    FROM inventory_text QUALIFY row_number() OVER (PARTITION BY device, poll_ts, walk, idx ORDER BY line_no DESC) = 1
)
SELECT device, poll_ts, idx AS if_index, text AS if_name,
    (
        SELECT a.text FROM answers a
        WHERE a.walk = 'alias' AND a.device = p.device AND a.poll_ts = p.poll_ts AND a.idx = p.idx
    ) AS if_alias,
    (
        SELECT arg_min(e.idx, e.line_no) FROM answers e
        WHERE e.walk = 'entity' AND e.device = p.device AND e.poll_ts = p.poll_ts AND e.text = p.text
    ) AS ent_index
FROM answers p WHERE walk = 'name' AND is_physical
