WITH aliases AS (
    SELECT device, poll_ts, idx AS if_index, arg_max(text, line_no) AS if_alias
    FROM walked_text WHERE target = '1.3.6.1.2.1.31.1.1.1.18' GROUP BY ALL
),
changes AS (
    SELECT device, if_index, if_alias, poll_ts
    FROM (SELECT DISTINCT device, if_index FROM aliases)
    JOIN good_captures USING (device)
    LEFT JOIN aliases USING (device, if_index, poll_ts)
    WHERE kind = 'snmp_walk' AND target = '1.3.6.1.2.1.31.1.1.1.18'
    QUALIFY if_alias IS DISTINCT FROM lag(if_alias) OVER (PARTITION BY device, if_index ORDER BY poll_ts)
)
SELECT device, if_index, (count(if_alias) OVER interface)::INT AS version, if_alias, poll_ts AS valid_from,
    lead(poll_ts) OVER interface AS valid_to
FROM changes WINDOW interface AS (PARTITION BY device, if_index ORDER BY poll_ts)
QUALIFY if_alias IS NOT NULL
