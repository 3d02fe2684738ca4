"""Jobs that discover and report on PPPoE services on MikroTik routers."""

from pyspark.sql import DataFrame, SparkSession

from linewatch.network import Kind
from linewatch.operators.captures import successful_capture_lines, successful_polls
from linewatch.operators.discovery import (
    POLL_DOCUMENT_SCHEMA,
    SERVICE_MACROS,
    build_discovery_json,
)
from linewatch.operators.services import (
    count_service_sessions,
    numbered_services,
    parse_pppoe_services,
    services_as_of_polls,
)
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.sources.database import Table, publish_table
from linewatch.sources.telemetry import Telemetry

SERVICE_DOCUMENTS = Table("service_documents", POLL_DOCUMENT_SCHEMA)


def service_discovery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ordinal_macro: str = "{#SERVICEID}",
) -> DataFrame:
    """Return each router's enabled services and interfaces, and publish a discovery document per successful poll."""
    tables = Telemetry(spark, source)
    captures = tables.captures
    services = checkpointed(
        numbered_services(
            parse_pppoe_services(
                successful_capture_lines(captures, tables.lines, Kind.PPPOE_SERVERS)
            )
        )
    )
    macros = {ordinal_macro: "ordinal", **SERVICE_MACROS}
    documents = build_discovery_json(
        services, successful_polls(captures, Kind.PPPOE_SERVERS), ["ordinal"], macros
    )
    publish_table(documents, resolve_output_folder(spark, target), SERVICE_DOCUMENTS)
    return services


def sessions_per_service(spark: SparkSession, source: str) -> DataFrame:
    """Count the sessions for each discovered service at each poll."""
    tables = Telemetry(spark, source)
    captures, lines = tables.captures, tables.lines
    parsed_services = parse_pppoe_services(
        successful_capture_lines(captures, lines, Kind.PPPOE_SERVERS)
    )
    session_polls = successful_polls(captures, Kind.PPPOE_TERSE)
    service_polls = successful_polls(captures, Kind.PPPOE_SERVERS)
    services = services_as_of_polls(session_polls, parsed_services, service_polls)
    return count_service_sessions(
        successful_capture_lines(captures, lines, Kind.PPPOE_TERSE),
        checkpointed(services),
    )
