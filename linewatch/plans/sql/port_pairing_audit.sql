WITH polls AS (
    SELECT device, poll_ts FROM good_captures
    WHERE kind = 'snmp_walk'
        AND target IN ('1.3.6.1.2.1.31.1.1.1.1', '1.3.6.1.2.1.31.1.1.1.18', '1.3.6.1.2.1.47.1.1.1.1.7')
    GROUP BY ALL HAVING count(*) = 3
),
ports AS (
    SELECT device, if_index, if_name, ent_index,
        (
            SELECT arg_min(ent_name, ordinal) FROM optical_port_discovery d
            WHERE d.device = p.device AND d.poll_ts = p.poll_ts AND d.if_name = p.if_name
        ) AS paired_with
    FROM optical_ports_by_name p
    WHERE poll_ts = (SELECT max(poll_ts) FROM polls WHERE device = p.device)
)
SELECT *, if(paired_with IS NULL, 'missed', 'mispaired') AS finding
FROM ports WHERE paired_with IS DISTINCT FROM if_name
