SELECT device, if(contains(peer_ip, ':'), 'ipv6', 'ipv4') AS family, peer_ip, asn, as_name FROM peer_as_names
