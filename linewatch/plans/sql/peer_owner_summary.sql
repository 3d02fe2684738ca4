SELECT as_name, count(*) AS peerings, count(*) FILTER (contains(peer_ip, ':')) AS ipv6_peerings,
    count(DISTINCT device) AS routers, count(DISTINCT peer_ip) AS addresses, count(DISTINCT asn) AS as_numbers
FROM peer_as_names GROUP BY as_name
