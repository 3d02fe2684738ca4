-- The answers of polls whose name, alias and entity walks are all good.
WITH walks AS (
    SELECT device, poll_ts, target,
        CASE target
            WHEN '1.3.6.1.2.1.31.1.1.1.1' THEN 'name'
            WHEN '1.3.6.1.2.1.31.1.1.1.18' THEN 'alias'
            WHEN '1.3.6.1.2.1.47.1.1.1.1.7' THEN 'entity'
        END AS walk
    FROM good_captures WHERE kind = 'snmp_walk' AND walk IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY device, poll_ts) = 3
)
SELECT device, poll_ts, walk, line_no, idx, text, regexp_matches(text, '40GE|100GE|XG|Gi|25GE') AS is_physical
FROM walked_text JOIN walks USING (device, poll_ts, target)
