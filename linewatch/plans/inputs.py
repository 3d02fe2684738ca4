"""Loaders for derived tables shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linewatch.network import HUAWEI, ROUTER_KEYS, ROUTER_POLL_KEYS, VENDORS
from linewatch.operators.captures import (
    successful_capture_lines,
    successful_polls,
    get_latest_polls,
    filter_by_polls,
)
from linewatch.operators.keyed import join_lookup, union_all
from linewatch.operators.presence import login_presence
from linewatch.operators.rates import download_series, rate_series
from linewatch.operators.sessions import (
    extract_sessions_for_polls,
    extract_vendor_sessions,
    session_polls,
)
from linewatch.operators.timelines import number_polls
from linewatch.operators.traffic import label_items
from linewatch.scratch import checkpointed
from linewatch.sources.telemetry import Telemetry


def load_item_labels(tables: Telemetry) -> DataFrame:
    return label_items(tables.items, tables.hosts)


def load_rates(tables: Telemetry) -> DataFrame:
    return rate_series(tables.history, load_item_labels(tables))


def load_downloads(tables: Telemetry) -> DataFrame:
    return download_series(tables.history, load_item_labels(tables))


def load_vendor_sessions(tables: Telemetry, vendor: str) -> DataFrame:
    """Load a vendor's sessions. Callers must still join the result to its successful polls."""
    return extract_vendor_sessions(
        tables.captures, _session_output(tables, vendor), vendor
    )


def load_sessions_for_polls(
    tables: Telemetry, polls: DataFrame, vendors: Sequence[str] = VENDORS
) -> DataFrame:
    """Load the sessions for the given successful polls, reading only the days they cover."""
    pruned_tables = tables.during(polls)
    return union_all(
        *(
            extract_sessions_for_polls(
                pruned_tables.captures, _session_output(pruned_tables, v), v, polls
            )
            for v in vendors
        )
    )


def load_latest_lines(
    tables: Telemetry, kind: str, *targets: str
) -> tuple[DataFrame, DataFrame]:
    """Return `(lines, polls)` for each device's latest poll in which all the requested captures succeeded."""
    polls = checkpointed(
        get_latest_polls(successful_polls(tables.captures, kind, *targets))
    )
    pruned_tables = tables.during(polls)
    return (
        successful_capture_lines(
            filter_by_polls(pruned_tables.captures, polls),
            pruned_tables.lines,
            kind,
            *targets
        ),
        polls,
    )


def load_numbered_polls(tables: Telemetry) -> DataFrame:
    return number_polls(session_polls(tables.captures), ROUTER_KEYS)


def load_presence(tables: Telemetry) -> DataFrame:
    """Load the presence log for all successful polls."""
    return join_lookup(
        _reported_presence(tables), session_polls(tables.captures), ROUTER_POLL_KEYS
    )


def load_timeline(tables: Telemetry) -> DataFrame:
    """Load the presence log with the per-router sequence number of each successful poll."""
    return _reported_presence(tables).join(
        load_numbered_polls(tables), ROUTER_POLL_KEYS
    )


def _reported_presence(tables: Telemetry) -> DataFrame:
    return login_presence(
        union_all(*(load_vendor_sessions(tables, vendor) for vendor in VENDORS))
    )


def _session_output(tables: Telemetry, vendor: str) -> DataFrame:
    return tables.varbinds if vendor == HUAWEI else tables.lines
