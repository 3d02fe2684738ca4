WITH RECURSIVE devices AS (SELECT DISTINCT device FROM captures),
named AS (
    SELECT device, split_part(description, '--', 1) AS other FROM description_export
    WHERE contains(description, '--') AND other <> device AND other IN (SELECT device FROM devices)
),
links AS (SELECT device, other FROM named UNION SELECT other, device FROM named),
degrees AS (SELECT device, count(other) AS neighbours FROM devices LEFT JOIN links USING (device) GROUP BY device),
distances(origin, device, hops) USING KEY (origin, device) AS (
    SELECT device, device, 0 FROM devices
    UNION ALL
    SELECT DISTINCT d.origin, l.other, d.hops + 1 FROM distances d JOIN links l ON l.device = d.device
    WHERE NOT EXISTS (FROM recurring.distances k WHERE k.origin = d.origin AND k.device = l.other)
),
placed AS (
    SELECT d.device, origin AS hub, hops FROM distances d JOIN degrees g ON g.device = origin
    QUALIFY row_number() OVER (PARTITION BY d.device ORDER BY neighbours DESC, origin) = 1
),
tree AS (
    SELECT p.*, (
        SELECT min(l.other) FROM links l JOIN placed n ON n.device = l.other
        WHERE l.device = p.device AND n.hops = p.hops - 1
    ) AS next_hop
    FROM placed p
),
passed AS (
    SELECT next_hop AS device FROM tree
    UNION ALL
    SELECT next_hop FROM passed JOIN tree USING (device)
)
SELECT device, hub, neighbours, hops, next_hop, (SELECT count(*) FROM passed WHERE passed.device = t.device) AS behind
FROM tree t JOIN degrees USING (device)
