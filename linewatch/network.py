"""Telemetry constants: vendors, capture kinds, OIDs and key columns."""

HUAWEI = "huawei"
MIKROTIK = "mikrotik"
VENDORS = (HUAWEI, MIKROTIK)

# A poll is one collection run against a device; a capture is one command executed during that poll.
ROUTER_KEYS = ["vendor", "device"]
POLL_KEYS = ["device", "poll_ts"]
ROUTER_POLL_KEYS = ["vendor", "device", "poll_ts"]
CAPTURE_KEYS = ["device", "poll_ts", "kind", "target"]
ROUTER_LOGIN_KEYS = ["vendor", "device", "login"]
SUBSCRIBER_KEYS = ["vendor", "host", "subscriber"]


class Kind:
    """The type of command that a capture ran."""

    SNMP_VALUES = "snmp_values"
    SNMP_WALK = "snmp_walk"
    DESCRIPTION_FILE = "description_file"
    PPPOE_STATS = "pppoe_stats"
    PPPOE_TERSE = "pppoe_terse"
    PPP_ACTIVE = "ppp_active"
    PPPOE_SERVERS = "pppoe_servers"


class Oid:
    """OIDs of the SNMP table columns that collectors walk."""

    # Standard MIBs: interfaces, hardware entities and BGP peers.
    IF_NAME = "1.3.6.1.2.1.31.1.1.1.1"
    IF_ALIAS = "1.3.6.1.2.1.31.1.1.1.18"
    ENTITY_NAME = "1.3.6.1.2.1.47.1.1.1.1.7"
    BGP_PEER_STATE = "1.3.6.1.2.1.15.3.1.2"

    # Huawei MIBs: access sessions, sessions per VLAN, optical modules and IPv6 BGP peers.
    SESSION_LOGIN = "1.3.6.1.4.1.2011.5.2.1.15.1.3"
    SESSION_ADDRESS = "1.3.6.1.4.1.2011.5.2.1.15.1.15"
    SESSION_VLAN = "1.3.6.1.4.1.2011.5.2.1.15.1.11"
    SESSION_AGE = "1.3.6.1.4.1.2011.5.2.1.16.1.18"
    VLAN_SESSIONS = "1.3.6.1.4.1.2011.5.25.40.1.1.13.1.4"
    OPTICAL_RX = "1.3.6.1.4.1.2011.5.25.31.1.1.3.1.32"
    OPTICAL_TX = "1.3.6.1.4.1.2011.5.25.31.1.1.3.1.33"
    BGP_IPV6_PEER_STATE = "1.3.6.1.4.1.2011.5.25.177.1.1.2.1.5.0.2.1.2.16"
