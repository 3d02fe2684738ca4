WITH peers AS (SELECT DISTINCT * FROM bgp_peers),
candidates AS (
    SELECT p.*, value AS as_name, attribute AS source
    FROM peers p JOIN whois_attributes ON lookup_key = 'AS' || asn WHERE attribute = 'as' AND value <> 'NO_NAME'
    UNION ALL
    SELECT p.*, value, attribute FROM peers p JOIN whois_attributes ON lookup_key = peer_ip WHERE attribute <> 'as'
    UNION ALL
    SELECT *, 'NO_NAME', 'none' FROM peers
)
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY device, peer_ip, asn ORDER BY list_position(['as', 'owner', 'org_name', 'netname', 'none'], source)
) = 1
