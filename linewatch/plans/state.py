"""Jobs that maintain the session state: the online list and the roster of offline subscribers.

All jobs use the same tables and can share one `target`. A new state is seeded from the source's
`stored_sessions`. Applied polls are committed together with both lists, so reruns and restarts are
idempotent. A late-arriving poll is inserted between the adjacent stored polls, even if those are
no longer in the source. When `mirror` is set to a JDBC URL, a sync also replicates the polled
routers' online and offline rows to the `session_lists` table in that database.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linewatch.functions.text import coalesce_empty
from linewatch.network import HUAWEI, MIKROTIK, ROUTER_KEYS, VENDORS
from linewatch.operators import reconcile, roster
from linewatch.operators.captures import get_latest_polls
from linewatch.operators.keyed import join_lookup, union_all
from linewatch.operators.reconcile import SessionState
from linewatch.operators.sessions import SESSION_FIELDS, session_polls
from linewatch.plans import inputs
from linewatch.plans import session_store as store
from linewatch.plans.session_store import (
    ONLINE,
    ROSTER_LOG,
    STATE_SCHEMA,
    PollBatch,
    read_state,
)
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.session import run_concurrently
from linewatch.sources.database import Change, Database, Table
from linewatch.sources.exports import export_sessions_csv
from linewatch.sources.file_spans import PROCESSED_FILES, find_unprocessed_captures
from linewatch.sources.telemetry import Telemetry

PURGE_LOG = Table("purged", STATE_SCHEMA)
CSV_FOLDER = "sessions_csv"

VENDOR_COLUMNS = {
    HUAWEI: ["snmp_index", "login", "ip_address", "vlan", "connection_time"],
    MIKROTIK: ["login", "vlan", "uptime", "mtu"],
}


def session_sync_huawei(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    mirror: str | None = None,
) -> DataFrame:
    """Apply new Huawei polls: replace the online list, append departures and export the sessions as CSV.

    This job only adds to the roster; `roster_purge` removes reconnected logins.
    """
    return _sync_vendor_sessions(Telemetry(spark, source), target, HUAWEI, mirror)


def session_sync_mikrotik(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    mirror: str | None = None,
) -> DataFrame:
    """Apply new MikroTik polls: replace the online list, and update the roster with departures and reconnections."""
    return _sync_vendor_sessions(Telemetry(spark, source), target, MIKROTIK, mirror)


def roster_purge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Move the roster rows of reconnected logins to the purge log, and return all rows with a `purged` flag."""
    database = open_state(Telemetry(spark, source), target)
    roster_log = store.read_roster_log(database)
    state = SessionState(
        store.read_online(database), roster.open_departures(roster_log)
    )
    flagged_roster = checkpointed(reconcile.purge_reconnected(state))
    # Return entries act as tombstones, so a late-arriving poll cannot put a purged login back on the roster.
    reconnected = join_lookup(
        flagged_roster.where("purged"),
        database.read(store.APPLIED_POLL_RANGES),
        ROUTER_KEYS,
    )
    return_entries = roster.get_latest_returns(
        union_all(roster_log, roster.build_return_entries(reconnected, "last_poll"))
    )
    with database.change() as change:
        run_concurrently(
            spark,
            partial(
                change.replace,
                ROSTER_LOG.table,
                union_all(flagged_roster.where("not purged"), return_entries),
            ),
            partial(change.append, PURGE_LOG, flagged_roster.where("purged")),
        )
    return flagged_roster.selectExpr(
        "row_id", *ROUTER_KEYS, "login", "vlan", "created_at as offline_start", "purged"
    )


def reconcile_newest_poll(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Catch up after downtime by applying only each router's latest poll, and return the changes per login.

    The next sync backfills the skipped polls.
    """
    tables = Telemetry(spark, source)
    database = open_state(tables, target)
    pending_polls = store.find_pending_polls(
        database, get_latest_polls(session_polls(tables.captures), ROUTER_KEYS)
    ).where("is_newest")
    previous_state = read_state(database)
    batch = PollBatch(tables, database, pending_polls, VENDORS)
    departures = checkpointed(batch.roster_entries(purging=[]))
    entries = union_all(
        departures, roster.build_return_entries(batch.sessions, "poll_ts")
    )
    with database.change() as change:
        run_concurrently(
            spark,
            *batch.writes(change, entries),
            *store.applied_poll_writes(database, change, pending_polls),
        )
    return reconcile.change_counts(
        previous_state, departures, read_state(database)
    ).join(pending_polls, ROUTER_KEYS, "left_semi")


def session_replay_huawei(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the Huawei online list and purged roster from all polls, overwriting any existing Huawei state."""
    tables = Telemetry(spark, source)
    database = open_state(tables, target)
    polls = checkpointed(session_polls(tables.captures, [HUAWEI]))
    sessions = _parse_sessions(tables, polls, [HUAWEI])
    pending_polls = roster.position_initial_polls(polls)
    online = store.read_online(database)
    table_data = {
        ONLINE: (
            online,
            reconcile.update_online_list(online.limit(0), sessions, polls),
        ),
        ROSTER_LOG.table: (
            store.read_roster_log(database),
            roster.build_log_entries(
                pending_polls, sessions, sessions.limit(0), [HUAWEI]
            ),
        ),
        store.INITIAL_STATE: (database.read(store.INITIAL_STATE), online.limit(0)),
        store.SESSION_SNAPSHOTS: (
            database.read(store.SESSION_SNAPSHOTS),
            store.to_session_snapshots(sessions),
        ),
        store.APPLIED_POLLS: (
            database.read(store.APPLIED_POLLS),
            store.with_poll_day(polls),
        ),
        store.APPLIED_POLL_RANGES: (
            database.read(store.APPLIED_POLL_RANGES),
            store.get_poll_ranges(polls),
        ),
        PROCESSED_FILES: (database.read(PROCESSED_FILES), polls.limit(0)),
    }
    is_other_vendor = col("vendor") != HUAWEI
    table_data = {
        table: union_all(existing.where(is_other_vendor), rebuilt)
        for table, (existing, rebuilt) in table_data.items()
    }
    with database.change() as change:
        change.replace_all(table_data)
    return replay_view(read_state(database))


def offline_aging(spark: SparkSession, source: str) -> DataFrame:
    """Count each router's offline subscribers by time offline, after applying all polls."""
    tables = Telemetry(spark, source)
    initial_state = SessionState.split(tables.stored_sessions)
    polls = checkpointed(session_polls(tables.captures))
    sessions = _parse_sessions(tables, polls, VENDORS)
    # Only the MikroTik sync removes reconnected logins from the roster.
    mikrotik_sessions = sessions.where(col("vendor") == MIKROTIK)
    offline = reconcile.update_offline_roster(
        initial_state.offline,
        _detect_departures(sessions, polls, initial_state.online),
        mikrotik_sessions,
    )
    state = SessionState(
        reconcile.update_online_list(initial_state.online, sessions, polls), offline
    )
    return reconcile.roster_ages(state, tables.captures.agg(F.max("poll_ts")).scalar())


def open_state(tables: Telemetry, target: str | None) -> Database:
    """Open the session store at `target`, seeding a new one from the source's `stored_sessions`."""
    return store.open_session_store(
        resolve_output_folder(tables.spark, target),
        tables.spark,
        tables.stored_sessions,
    )


def apply_polls(
    tables: Telemetry,
    database: Database,
    change: Change,
    due: DataFrame,
    vendors: Sequence[str],
) -> None:
    """Apply the vendors' pending polls (`due`) to the state, and export CSV for Huawei routers with a newer poll."""
    batch = PollBatch(tables, database, due, vendors)
    null_session_columns = dict.fromkeys(
        ["row_id", "snmp_index", "ip_address", "connection_time"], lit(None)
    )
    entries = batch.roster_entries(purging=[MIKROTIK]).withColumns(null_session_columns)
    writes = [
        *batch.writes(change, entries),
        *store.applied_poll_writes(database, change, due),
    ]
    if HUAWEI in vendors:
        latest_polls = batch.newest.where(col("vendor") == HUAWEI)
        writes.append(
            partial(
                export_sessions_csv,
                batch.assembled,
                latest_polls,
                f"{database.location}/{CSV_FOLDER}",
            )
        )
    run_concurrently(tables.spark, *writes)


def vendor_view(state: SessionState, vendor: str) -> DataFrame:
    """Return one vendor's online and offline rows, with the columns that its routers report."""
    df = state.where(col("vendor") == vendor).rows()
    return df.select("device", "status", *VENDOR_COLUMNS[vendor], "created_at")


def network_view(state: SessionState) -> DataFrame:
    """Return both vendors' online and offline rows, with nulls in the columns that a vendor's routers don't report."""
    df = union_all(
        *(
            vendor_view(state, vendor).withColumn("vendor", lit(vendor))
            for vendor in VENDORS
        )
    )
    return df.select(*ROUTER_KEYS, "status", *SESSION_FIELDS, "created_at")


def replay_view(state: SessionState) -> DataFrame:
    """Return the Huawei online and offline rows, with each session's last-seen timestamp."""
    df = (
        state.where(col("vendor") == HUAWEI)
        .rows()
        .withColumn("vlan", coalesce_empty("vlan"))
    )
    return df.selectExpr(
        "device", "status", "snmp_index", "login", "vlan", "created_at as last_seen"
    )


def _sync_vendor_sessions(
    tables: Telemetry, target: str | None, vendor: str, mirror: str | None
) -> DataFrame:
    database = open_state(tables, target)
    captures, processed_files = find_unprocessed_captures(tables, vendor, database)
    pending_polls = store.find_pending_polls(
        database, session_polls(captures, [vendor])
    )
    if ONLINE.name not in database.tables or not pending_polls.isEmpty():
        with database.change() as change:
            apply_pending_polls = partial(
                apply_polls, tables, database, change, pending_polls, [vendor]
            )
            run_concurrently(
                tables.spark,
                apply_pending_polls,
                partial(change.replace, PROCESSED_FILES, processed_files),
            )
            if mirror:
                store.mirror_session_lists(database, change, pending_polls, mirror)
    return vendor_view(read_state(database), vendor)


def _parse_sessions(
    tables: Telemetry, polls: DataFrame, vendors: Sequence[str]
) -> DataFrame:
    """Parse and checkpoint the sessions, since the online list, departure detection and the purge all reuse them."""
    return checkpointed(inputs.load_sessions_for_polls(tables, polls, vendors))


def _detect_departures(
    sessions: DataFrame, polls: DataFrame, online: DataFrame
) -> DataFrame:
    """Detect departures with each vendor's own rule, and union the results."""

    def detect_for_vendor(vendor: str) -> DataFrame:
        vendor_dfs = (
            df.where(col("vendor") == vendor) for df in (sessions, polls, online)
        )
        return reconcile.DEPARTURE_RULES[vendor](*vendor_dfs)

    return union_all(*map(detect_for_vendor, VENDORS))
