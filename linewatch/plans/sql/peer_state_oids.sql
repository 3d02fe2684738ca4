-- Where a router reports each peer's state; `oid` is null for an invalid address.
WITH spelled AS (
    SELECT DISTINCT device, peer_ip, 8 - len(regexp_extract_all(peer_ip, '[^:]+')) AS left_out,
        if(left_out > 0, regexp_replace(regexp_replace(regexp_replace(peer_ip, '^::', 'x::'), '::$', '::x'),
            '::', ':' || repeat('0:', left_out)), peer_ip) AS marked,
        if(contains(peer_ip, 'x'), '', replace(replace(marked, 'x:', ''), ':x', '')) AS in_full
    FROM bgp_peers
)
SELECT device, peer_ip,
    if(contains(peer_ip, ':'), '1.3.6.1.4.1.2011.5.25.177.1.1.2.1.5.0.2.1.2.16', '1.3.6.1.2.1.15.3.1.2') AS target,
    target || '.' || CASE
        WHEN regexp_full_match(in_full, '(?i)[0-9a-f]{1,4}(:[0-9a-f]{1,4}){7}') THEN array_to_string(
            [('0x' || part)::INT // 256 || '.' || ('0x' || part)::INT % 256 FOR part IN string_split(in_full, ':')], '.')
        WHEN regexp_full_match(peer_ip, '(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}')
            AND list_max(try_cast(string_split(peer_ip, '.') AS INT[])) <= 255 THEN peer_ip
    END AS oid
FROM spelled
