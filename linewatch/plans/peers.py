"""Jobs that discover and report on BGP peers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from linewatch.network import Oid
from linewatch.operators.captures import successful_capture_varbinds
from linewatch.operators.discovery import PEER_MACROS, build_discovery_json
from linewatch.operators.peers import (
    address_family,
    find_as_outages,
    owner_totals,
    peer_states,
    parse_whois_attributes,
    resolve_as_names,
    state_readings,
)
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.sources.database import Table, publish_table
from linewatch.sources.telemetry import Telemetry

PEER_DOCUMENTS = Table(
    "peer_documents", "device string, family string, entries bigint, document string"
)


def whois_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Return all candidate owner names in the stored WHOIS responses, for debugging AS name resolution."""
    return parse_whois_attributes(Telemetry(spark, source).whois_lines)


def peer_as_names(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each BGP peer's AS owner name. The `source` column records where the name came from."""
    return resolve_as_names(
        Telemetry(spark, source).peers, checkpointed(whois_attributes(spark, source))
    )


def peer_owner_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count peerings and routers per network owner."""
    return owner_totals(peer_as_names(spark, source))


def bgp_peer_discovery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each router's peers with their AS names, and publish IPv4 and IPv6 discovery documents per router."""
    named_peers = peer_as_names(spark, source)
    peers = checkpointed(
        named_peers.select(
            "device", address_family().alias("family"), "peer_ip", "asn", "as_name"
        )
    )
    document_keys = (
        peers.select("device")
        .distinct()
        .withColumn("family", explode(lit(["ipv4", "ipv6"])))
    )
    documents = build_discovery_json(
        peers, document_keys, ["peer_ip", "asn"], PEER_MACROS
    )
    publish_table(documents, resolve_output_folder(spark, target), PEER_DOCUMENTS)
    return peers


def bgp_peer_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each IPv4 and IPv6 peer's session state from the SNMP walks, with a reason if it is `unknown`."""
    tables = Telemetry(spark, source)
    return peer_states(tables.peers, tables.bgp_walks[0], _peer_state_readings(tables))


def peer_as_outages(spark: SparkSession, source: str) -> DataFrame:
    """Return the start and duration of each outage in which no router had a BGP session to a neighbouring AS.

    Session states are forward-filled, so failed or missing walks neither start nor end an outage.
    Only bare numeric states are used; values printed with their enum label are ignored.
    """
    tables = Telemetry(spark, source)
    return find_as_outages(tables.peers, _peer_state_readings(tables).where("is_bare"))


def _peer_state_readings(tables: Telemetry) -> DataFrame:
    return state_readings(
        successful_capture_varbinds(
            *tables.bgp_walks, Oid.BGP_PEER_STATE, Oid.BGP_IPV6_PEER_STATE
        )
    )
