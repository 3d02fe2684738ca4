"""Session state tables, and the reads and writes that update them incrementally from polls.

An update needs only the stored state and the new polls, so captures can be deleted from the source once applied.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, greatest, isnotnull

from linewatch.functions.times import HOUR, day_of, epoch_seconds, floor_to_multiple
from linewatch.network import HUAWEI, MIKROTIK, ROUTER_KEYS, ROUTER_POLL_KEYS, VENDORS
from linewatch.operators import roster
from linewatch.operators.captures import filter_by_polls
from linewatch.operators.keyed import join_lookup, matching, replace_snapshot, union_all
from linewatch.operators.reconcile import SessionState
from linewatch.operators.sessions import (
    assemble_sessions,
    normalize_huawei_sessions,
    extract_sessions_for_polls,
)
from linewatch.scratch import checkpointed
from linewatch.sources.database import (
    Change,
    Database,
    Parts,
    Table,
    distinct_days,
    ensure_tables,
)
from linewatch.sources.file_spans import (
    FILE_POLL_RANGES,
    PROCESSED_FILES,
    prune_source_files,
)
from linewatch.sources.jdbc import Connection, upsert_rows
from linewatch.sources.logs import CompactedLog
from linewatch.sources.telemetry import Telemetry

# `row_id` is the sort key within a router: the id of an imported row, or a session's position in its poll.
STATE_SCHEMA = (
    "vendor string, device string, row_id bigint, snmp_index int, login string, ip_address string, vlan string, "
    "connection_time bigint, uptime string, mtu string, created_at timestamp_ntz"
)
INITIAL_STATE = Table("starting_state", f"{STATE_SCHEMA}, status string")
ONLINE = Table(
    "online", STATE_SCHEMA, bucket="concat_ws('-', vendor, pmod(xxhash64(device), 8))"
)
ROSTER_LOG = CompactedLog(
    Table(
        "roster_log",
        f"{STATE_SCHEMA}, event string, seen_ts timestamp_ntz, event_ts timestamp_ntz",
    ),
    roster.compacted_log,
)
# Sessions of every applied poll, used to diff late-arriving polls. `hour` is numeric for Parquet predicate pushdown.
SESSION_SNAPSHOTS = Table(
    "sightings", f"{STATE_SCHEMA}, hour bigint, day date", divided_by=("day",)
)
APPLIED_POLLS = Table(
    "applied_polls",
    "vendor string, device string, poll_ts timestamp_ntz, day date",
    divided_by=("day",),
)
APPLIED_POLL_RANGES = Table(
    "applied_spans",
    "vendor string, device string, first_poll timestamp_ntz, last_poll timestamp_ntz",
)
SOURCE_TABLES = {HUAWEI: ["varbinds"], MIKROTIK: ["captures", "capture_lines"]}
MIRROR_TABLE = "session_lists"

type Writes = list[Callable[[], None]]


class PollBatch:
    """The given vendors' pending polls, from `roster.position_pending_polls`, parsed once for all affected tables."""

    def __init__(
        self,
        tables: Telemetry,
        database: Database,
        pending_polls: DataFrame,
        vendors: Sequence[str],
    ):
        self._database = database
        self._due = pending_polls
        self._has_repeats = MIKROTIK in vendors
        self.newest = pending_polls.where("is_newest")
        table_names = [name for vendor in vendors for name in SOURCE_TABLES[vendor]]
        source, self._file_spans = prune_source_files(
            tables, table_names, pending_polls, database
        )
        session_dfs = []
        if HUAWEI in vendors:
            huawei_polls = pending_polls.where(col("vendor") == HUAWEI)
            self.assembled = checkpointed(
                assemble_sessions(filter_by_polls(source.varbinds, huawei_polls))
            )
            session_dfs.append(normalize_huawei_sessions(self.assembled))
        if MIKROTIK in vendors:
            session_dfs.append(
                checkpointed(
                    extract_sessions_for_polls(
                        source.captures, source.lines, MIKROTIK, pending_polls
                    )
                )
            )
        self.sessions = union_all(*session_dfs)
        self._buckets = database.buckets_of(ONLINE, self.newest)
        self._online = read_online(database, self._buckets)

    def roster_entries(self, purging: Sequence[str]) -> DataFrame:
        """Build log entries by diffing in-order polls with the online list, and late ones with adjacent stored polls."""
        adjacent_sessions = [
            join_lookup(
                self._online,
                self.newest.selectExpr(*ROUTER_KEYS, "before_ts as poll_ts"),
                ROUTER_KEYS,
            )
        ]
        if ONLINE.name in self._database.tables:
            late_polls = self._due.where("after_ts is not null")
            adjacent_sessions += _read_stored_sessions(
                self._database,
                _explode_range_bounds(late_polls, "before_ts", "after_ts"),
            )
        return roster.build_log_entries(
            self._due, self.sessions, union_all(*adjacent_sessions), purging
        )

    def writes(self, change: Change, entries: DataFrame) -> Writes:
        """Return deferred writes that replace the polled routers' online rows and append new rows to the other tables."""
        database = self._database
        if ROSTER_LOG.table.name not in database.tables:
            entries = union_all(read_roster_log(database), entries)
        latest_sessions = self.sessions.join(
            self.newest, ROUTER_POLL_KEYS, "left_semi"
        ).withColumnRenamed("poll_ts", "created_at")
        latest_sessions = (
            latest_sessions.distinct() if self._has_repeats else latest_sessions
        )
        online = replace_snapshot(
            self._online, latest_sessions, self.newest.select(*ROUTER_KEYS)
        )
        return [
            partial(ROSTER_LOG.append, database, change, entries),
            partial(change.replace, ONLINE, online, self._buckets),
            partial(
                change.append, SESSION_SNAPSHOTS, to_session_snapshots(self.sessions)
            ),
            partial(change.append, FILE_POLL_RANGES, self._file_spans),
        ]


def open_session_store(
    location: str, spark: SparkSession, initial_state: DataFrame | None
) -> Database:
    """Open the store at `location`, seeding a new one with `initial_state`: online and offline rows with a `status`."""
    tables = [
        INITIAL_STATE,
        SESSION_SNAPSHOTS,
        APPLIED_POLLS,
        APPLIED_POLL_RANGES,
        FILE_POLL_RANGES,
        PROCESSED_FILES,
    ]
    if "offline" in Database(spark, location).tables:
        raise ValueError(
            f"{location} has no roster log. Start a new target from its lists, as stored_sessions."
        )
    return ensure_tables(
        spark,
        location,
        tables,
        None if initial_state is None else {INITIAL_STATE: initial_state},
    )


def read_state(database: Database) -> SessionState:
    """Read the online and offline lists at the same version. Each defaults to the initial state until first updated."""
    return _build_session_state(read_online(database), read_roster_log(database))


def read_online(database: Database, buckets: Parts = None) -> DataFrame:
    return (
        database.read(ONLINE, buckets)
        if ONLINE.name in database.tables
        else _read_initial_state(database).online
    )


def read_roster_log(database: Database) -> DataFrame:
    if ROSTER_LOG.table.name in database.tables:
        return database.read(ROSTER_LOG.table)
    return roster.build_initial_entries(_read_initial_state(database).offline)


def find_pending_polls(database: Database, polls: DataFrame) -> DataFrame:
    """Return the polls that have not been applied yet, with the timestamps of their adjacent polls.

    Reads only the `APPLIED_POLLS` partitions for the polls' own days, then widens the date range exponentially
    while a late poll's adjacent poll falls outside it.
    """
    boundary_polls = _explode_range_bounds(
        database.read(APPLIED_POLL_RANGES), "first_poll", "last_poll"
    )
    stored_days = database.days(APPLIED_POLLS, date.min)
    for attempt in count():
        radius_days, poll_days = 4**attempt - 1, (
            distinct_days(with_poll_day(polls)) if stored_days else []
        )
        days_to_read = [
            day
            for day in stored_days
            if any(
                abs(day - poll_day) <= timedelta(radius_days) for poll_day in poll_days
            )
        ]
        polls = checkpointed(
            roster.position_pending_polls(
                polls,
                union_all(database.read(APPLIED_POLLS, days_to_read), boundary_polls),
            )
        )
        late_polls = polls.where(
            isnotnull("after_ts") & (col("before_ts") > roster.initial_state_ts())
        )
        max_gap_days = greatest(
            _days_between("before_ts", "poll_ts"), _days_between("poll_ts", "after_ts")
        )
        if (
            days_to_read == stored_days
            or late_polls.where(max_gap_days > radius_days).isEmpty()
        ):
            return polls


def applied_poll_writes(database: Database, change: Change, polls: DataFrame) -> Writes:
    """Return deferred writes that mark `polls` as applied, so that `find_pending_polls` skips them."""
    boundary_polls = _explode_range_bounds(
        database.read(APPLIED_POLL_RANGES), "first_poll", "last_poll"
    )
    return [
        partial(change.append, APPLIED_POLLS, with_poll_day(polls)),
        partial(
            change.replace,
            APPLIED_POLL_RANGES,
            get_poll_ranges(union_all(boundary_polls, polls)),
        ),
    ]


def rebuild_rosters(database: Database, change: Change, polls: DataFrame) -> None:
    """Rebuild the purged rosters of the routers in `polls`, replaying only those polls' stored sessions."""
    routers = polls.select(*ROUTER_KEYS)
    initial_state = _read_initial_state(database)
    roster_log, snapshots = _read_staged_tables(
        database, change, ROSTER_LOG.table, SESSION_SNAPSHOTS
    )
    sessions = matching(_snapshots_to_sessions(snapshots), polls, ROUTER_POLL_KEYS)
    online = initial_state.online.withColumn("poll_ts", roster.initial_state_ts())
    entries = union_all(
        roster.build_initial_entries(
            matching(initial_state.offline, routers, ROUTER_KEYS)
        ),
        roster.build_log_entries(
            roster.position_initial_polls(polls), sessions, online, VENDORS
        ),
    )
    change.replace(ROSTER_LOG.table, replace_snapshot(roster_log, entries, routers))


def mirror_session_lists(
    database: Database, change: Change, routers: DataFrame, url: str
) -> None:
    """Replace the given routers' online and offline rows in `MIRROR_TABLE` over JDBC, in a single transaction.

    This runs before the change is committed, so if a run fails in between, the retry sends the rows again.
    """
    online, roster_log = (
        matching(df, routers, ROUTER_KEYS)
        for df in _read_staged_tables(database, change, ONLINE, ROSTER_LOG.table)
    )
    upsert_rows(
        _build_session_state(online, roster_log).rows(),
        Connection.from_environment(url),
        MIRROR_TABLE,
        ROUTER_KEYS,
    )


def to_session_snapshots(sessions: DataFrame) -> DataFrame:
    return _with_hour(sessions).withColumnRenamed("poll_ts", "created_at")


def with_poll_day(polls: DataFrame) -> DataFrame:
    return polls.withColumn("day", day_of("poll_ts"))


def get_poll_ranges(polls: DataFrame) -> DataFrame:
    return polls.groupBy(*ROUTER_KEYS).agg(
        F.min("poll_ts").alias("first_poll"), F.max("poll_ts").alias("last_poll")
    )


def _build_session_state(online: DataFrame, roster_log: DataFrame) -> SessionState:
    return SessionState(
        online, roster.open_departures(roster_log).select(*online.columns)
    )


def _read_staged_tables(
    database: Database, change: Change, *tables: Table
) -> list[DataFrame]:
    return [database.scan(table, change.folders[table.name]) for table in tables]


def _read_initial_state(database: Database) -> SessionState:
    return SessionState.split(database.read(INITIAL_STATE))


def _read_stored_sessions(database: Database, polls: DataFrame) -> list[DataFrame]:
    """Read the sessions of the given applied polls, which may include the initial state. Return `[]` for no polls."""
    poll_hours = _with_hour(polls).select("day", "hour").distinct().collect()
    if not poll_hours:
        return []
    days, hours = zip(*poll_hours)
    stored_sessions = _snapshots_to_sessions(
        database.read(SESSION_SNAPSHOTS, days).where(col("hour").isin(*hours))
    )
    initial_sessions = (
        _read_initial_state(database)
        .online.withColumn("poll_ts", roster.initial_state_ts())
        .where(day_of("poll_ts").isin(*days))
    )
    return [
        matching(union_all(stored_sessions, initial_sessions), polls, ROUTER_POLL_KEYS)
    ]


def _snapshots_to_sessions(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("poll_ts", col("created_at")).drop("hour", "day")


def _with_hour(df: DataFrame) -> DataFrame:
    return with_poll_day(df).withColumn(
        "hour", floor_to_multiple(epoch_seconds("poll_ts"), HOUR)
    )


def _explode_range_bounds(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return ranges.select(
        *ROUTER_KEYS, explode(array(start_col, end_col)).alias("poll_ts")
    )


def _days_between(start_col: str, end_col: str) -> Column:
    return datediff(day_of(end_col), day_of(start_col))
