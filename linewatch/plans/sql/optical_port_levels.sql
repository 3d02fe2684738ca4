WITH polls AS (
    SELECT device, poll_ts FROM good_captures
    WHERE kind = 'snmp_walk'
        AND target IN ('1.3.6.1.2.1.31.1.1.1.1', '1.3.6.1.2.1.31.1.1.1.18', '1.3.6.1.2.1.47.1.1.1.1.7')
    GROUP BY ALL HAVING count(*) = 3
),
levels AS (
    SELECT device, ent_index,
        arg_max(power, poll_ts) FILTER (direction = 'RX') AS rx_power, max(poll_ts) FILTER (direction = 'RX') AS rx_at,
        arg_max(power, poll_ts) FILTER (direction = 'TX') AS tx_power,
        min(power) FILTER (direction = 'RX') AS min_rx_power
    FROM optical_power WHERE power IS NOT NULL GROUP BY ALL
)
SELECT device, if_index, if_name, if_alias, ent_index, rx_power, rx_at, tx_power, min_rx_power
FROM optical_ports_by_name p LEFT JOIN levels USING (device, ent_index)
WHERE poll_ts = (SELECT max(poll_ts) FROM polls WHERE device = p.device)
