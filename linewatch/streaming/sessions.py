"""Streaming jobs that incrementally update session state and presence events from captures."""

from datetime import date, timedelta
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lag, lead, struct, when

from linewatch.functions.times import day_of, epoch_seconds
from linewatch.network import HUAWEI, MIKROTIK, ROUTER_KEYS, ROUTER_POLL_KEYS, VENDORS
from linewatch.operators.keyed import matching, replace_snapshot, union_all
from linewatch.operators.presence import login_presence, presence_changes
from linewatch.operators.reconcile import SessionState
from linewatch.operators.roster import (
    is_newest,
    position_appended_polls,
    position_pending_polls,
)
from linewatch.operators.sessions import is_complete_poll, session_captures
from linewatch.operators.timelines import poll_order_window, number_polls
from linewatch.plans import state
from linewatch.plans.ingest import spool_ingest
from linewatch.plans.inputs import load_sessions_for_polls
from linewatch.plans.session_store import (
    PollBatch,
    mirror_session_lists,
    open_session_store,
    find_pending_polls,
    read_state,
    rebuild_rosters,
)
from linewatch.plans.state import replay_view, vendor_view
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.session import run_concurrently
from linewatch.sources.database import (
    Change,
    Database,
    Table,
    distinct_days,
    ensure_tables,
)
from linewatch.sources.telemetry import Telemetry
from linewatch.streaming.batches import (
    run_table_stream,
    run_streams,
    build_table_stream,
)

# `clock` is the poll time in epoch seconds, which enables Parquet predicate pushdown.
ARRIVALS = Table(
    "arrivals",
    "vendor string, device string, poll_ts timestamp_ntz, target string, landed_ts timestamp_ntz, "
    "clock bigint, day date",
    divided_by=("day",),
)
# The time range of each router's complete polls. It summarizes the partitions that a batch does not read.
ROUTER_WATERMARKS = Table(
    "router_marks",
    "vendor string, device string, first_poll timestamp_ntz, last_poll timestamp_ntz, last_landed timestamp_ntz",
)
EVENTS = Table(
    "presence_events",
    "vendor string, device string, login string, event_ts timestamp_ntz, event string, vlan string, day date",
    divided_by=("day",),
)


def stream_sessions_huawei(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    mirror: str | None = None,
) -> DataFrame:
    """Maintain the Huawei online list and purged roster, applying a poll once all four SNMP walks have arrived.

    A poll that arrives after a newer poll of the same router is ignored. `mirror` is a JDBC URL, as in the sync jobs.
    """
    return replay_view(
        _stream_session_state(
            Telemetry(spark, source),
            HUAWEI,
            None,
            target,
            files_per_batch,
            every,
            mirror,
        )
    )


def stream_sessions_mikrotik(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    mirror: str | None = None,
) -> DataFrame:
    """Maintain the MikroTik online list and roster, initialized from the source's `stored_sessions`.

    A poll that arrives after a newer poll of the same router is ignored. `mirror` is a JDBC URL, as in the sync jobs.
    """
    tables = Telemetry(spark, source)
    initial_sessions = tables.stored_sessions.where(col("vendor") == MIKROTIK)
    return vendor_view(
        _stream_session_state(
            tables, MIKROTIK, initial_sessions, target, files_per_batch, every, mirror
        ),
        MIKROTIK,
    )


def stream_presence_events(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of subscriber `up` and `down` events, correcting it when late polls arrive.

    A new poll can only change the events at its own timestamp and at the router's next poll, so only those
    are recomputed.
    """
    tables = Telemetry(spark, source)
    database = ensure_tables(
        spark,
        resolve_output_folder(spark, target),
        [ARRIVALS, ROUTER_WATERMARKS, EVENTS],
    )

    def process_batch(batch: DataFrame, change: Change) -> None:
        if not (polled_days := _record_arrivals(session_captures(batch), change)):
            return
        recent_polls = _with_previous_polls(database, change, polled_days[0])
        _update_watermarks(database, change, recent_polls)
        polls = checkpointed(
            number_polls(recent_polls, ROUTER_KEYS)
            .withColumn(
                "is_due",
                col("is_new")
                | lag("is_new", 1, False).over(poll_order_window(ROUTER_KEYS)),
            )
            .withColumn(
                "next_is_due",
                lead("is_due", 1, False).over(poll_order_window(ROUTER_KEYS)),
            )
            .where("is_due or next_is_due")
        )
        presence = login_presence(load_sessions_for_polls(tables, polls)).join(
            polls, ROUTER_POLL_KEYS
        )
        affected_polls = polls.where("is_due").select(
            *ROUTER_KEYS,
            col("poll_ts").alias("event_ts"),
            day_of("poll_ts").alias("day"),
        )
        events = presence_changes(presence).join(
            affected_polls, [*ROUTER_KEYS, "event_ts"]
        )
        days = distinct_days(affected_polls)
        change.replace(
            EVENTS,
            replace_snapshot(database.read(EVENTS, days), events, affected_polls),
            days,
        )

    run_table_stream(
        tables, ["captures"], database, process_batch, files_per_batch, every
    )
    return database.read(EVENTS).drop("day")


def stream_ingested_sessions(
    spark: SparkSession,
    spool: str,
    ingest_target: str,
    target: str | None = None,
    start_from: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest raw router files and maintain both vendors' online lists and offline rosters from them.

    One stream ingests each delivery into `ingest_target`, and another consumes the captures published there. The
    result matches that of the two sync jobs: a late poll is never ignored, but applied in poll-time order.
    `start_from` is a folder containing the `stored_sessions` used to initialize a new state.
    """
    ingest_stream = spool_ingest(spool, Database(spark, ingest_target), files_per_batch)
    location = state.open_state(
        Telemetry(spark, start_from or ingest_target), target
    ).location
    tables = Telemetry(spark, ingest_target)
    database = ensure_tables(spark, location, [ARRIVALS])

    def process_batch(batch: DataFrame, change: Change) -> None:
        if days := _record_arrivals(session_captures(batch), change):
            completed_polls = _polls_since_batch_start(database, change, days).where(
                "is_new"
            )
            state.apply_polls(
                tables,
                database,
                change,
                find_pending_polls(database, completed_polls),
                VENDORS,
            )

    run_streams(
        ingest_stream,
        build_table_stream(
            tables, ["captures"], database, process_batch, files_per_batch
        ),
        every=every,
    )
    return state.network_view(read_state(database))


def find_complete_polls(
    stored_captures: DataFrame, new_captures: DataFrame
) -> DataFrame:
    """Return the complete polls of the routers in `new_captures`, with `landed_ts`.

    `is_new` marks the polls that the new captures completed.
    """
    previous_captures = stored_captures.join(
        new_captures, ROUTER_KEYS, "left_semi"
    ).withColumn("earlier_target", col("target"))
    polls = (
        union_all(previous_captures, new_captures)
        .groupBy(*ROUTER_POLL_KEYS)
        .agg(
            is_complete_poll(col("target")).alias("is_whole"),
            (~is_complete_poll(col("earlier_target"))).alias("is_new"),
            F.max("landed_ts").alias("landed_ts"),
        )
    )
    return polls.where("is_whole").drop("is_whole")


def with_superseded_flags(polls: DataFrame) -> DataFrame:
    """Add the `counts` and `was_applied` flags to the output of `find_complete_polls`.

    `counts` is true unless the poll is superseded, meaning a newer poll of the same router arrived before it.
    `was_applied` is true if an earlier batch applied the poll.
    """
    current_and_later_window = Window.partitionBy(*ROUTER_KEYS).orderBy(desc("poll_ts"))
    landed_ts = col("landed_ts")
    stored_landed_ts = when(~col("is_new"), col("landed_ts"))
    return polls.withColumns(
        {
            "counts": landed_ts == F.min(landed_ts).over(current_and_later_window),
            "was_applied": ~col("is_new")
            & (landed_ts == F.min(stored_landed_ts).over(current_and_later_window)),
        }
    )


def _stream_session_state(
    tables: Telemetry,
    vendor: str,
    initial_sessions: DataFrame | None,
    target: str | None,
    files_per_batch: int | None,
    every: str | None,
    mirror: str | None,
) -> SessionState:
    """Apply the polls that are not superseded. These are normally newer than every poll already applied.

    However, a batch boundary can split polls that arrived together, which makes the remainder late. If files are also
    listed out of order, an applied poll may turn out to be superseded.
    """
    spark = tables.spark
    database = ensure_tables(
        spark,
        open_session_store(
            resolve_output_folder(spark, target), spark, initial_sessions
        ).location,
        [ARRIVALS, ROUTER_WATERMARKS],
    )

    def process_batch(batch: DataFrame, change: Change) -> None:
        if not (days := _record_arrivals(session_captures(batch, [vendor]), change)):
            return
        polls = with_superseded_flags(
            _polls_since_batch_start(database, change, database.days(ARRIVALS, days[0]))
        )
        polls = checkpointed(
            polls.withColumn("is_newest", is_newest()).join(
                database.read(ROUTER_WATERMARKS), ROUTER_KEYS, "left"
            )
        )
        is_pending = expr("is_new and counts")
        is_out_of_order = expr(
            "is_new and (landed_ts < last_landed or counts and poll_ts < last_poll)"
        )
        n_pending, n_out_of_order = polls.agg(
            count_if(is_pending), count_if(is_out_of_order)
        ).first()
        update_watermarks = partial(_update_watermarks, database, change, polls)
        if not n_pending:
            update_watermarks()
            return
        pending_polls = position_appended_polls(
            polls.where(is_pending), col("last_poll")
        )
        if n_out_of_order:
            polls = checkpointed(
                with_superseded_flags(_polls_since(database, change, date.min))
            )
            pending_polls = checkpointed(
                position_pending_polls(
                    polls.where("counts"), polls.where("was_applied")
                )
            )
        poll_batch = PollBatch(tables, database, pending_polls, [vendor])
        run_concurrently(
            spark,
            update_watermarks,
            *poll_batch.writes(change, poll_batch.roster_entries(purging=[vendor])),
        )
        superseded_polls = polls.where("was_applied and not counts")
        if n_out_of_order and not superseded_polls.isEmpty():
            rebuild_rosters(
                database,
                change,
                matching(polls.where("counts"), superseded_polls, ROUTER_KEYS),
            )
        if mirror:
            mirror_session_lists(database, change, pending_polls, mirror)

    run_table_stream(
        tables, ["captures"], database, process_batch, files_per_batch, every
    )
    return read_state(database)


def _record_arrivals(captures: DataFrame, change: Change) -> list[date]:
    """Append session captures to the arrivals table and return their poll days in ascending order."""
    change.append(
        ARRIVALS,
        captures.withColumns(
            {"clock": epoch_seconds("poll_ts"), "day": day_of("poll_ts")}
        ),
    )
    return change.days(ARRIVALS)


def _polls_since_batch_start(
    database: Database, change: Change, days: list[date]
) -> DataFrame:
    """Return the complete polls of this batch's routers on `days`, excluding any before the batch's earliest poll."""
    new_captures = change.written(ARRIVALS)
    min_clock = new_captures.agg(F.min("clock")).scalar()
    return find_complete_polls(
        database.read(ARRIVALS, days).where(col("clock") >= min_clock), new_captures
    )


def _polls_since(database: Database, change: Change, first_day: date) -> DataFrame:
    """Return the complete polls of this batch's routers from `first_day` on. Earlier partitions are not read."""
    return find_complete_polls(
        database.read(ARRIVALS, database.days(ARRIVALS, first_day)),
        change.written(ARRIVALS),
    )


def _with_previous_polls(
    database: Database, change: Change, first_day: date
) -> DataFrame:
    """Return enough recent polls to include the predecessor of every new poll.

    The predecessor is the router's last poll unless the new poll is late, in which case the lookback window grows
    exponentially until it is found.
    """
    watermarks = database.read(ROUTER_WATERMARKS)
    for attempt in count():
        lookback_start = first_day - timedelta(days=2**attempt - 1)
        older_polls = watermarks.where(day_of("last_poll") < lookback_start).selectExpr(
            *ROUTER_KEYS, "last_poll as poll_ts", "false as is_new"
        )
        polls = checkpointed(
            union_all(_polls_since(database, change, lookback_start), older_polls)
        )
        earliest_polls = (
            polls.groupBy(*ROUTER_KEYS)
            .agg(F.min(struct("poll_ts", "is_new")).alias("first"))
            .join(watermarks, ROUTER_KEYS)
        )
        if earliest_polls.where(
            "first.is_new and first_poll < first.poll_ts"
        ).isEmpty():
            return polls


def _update_watermarks(database: Database, change: Change, polls: DataFrame) -> None:
    poll_ranges = polls.selectExpr(
        *ROUTER_KEYS,
        "poll_ts as first_poll",
        "poll_ts as last_poll",
        "landed_ts as last_landed",
    )
    agg_exprs = F.min("first_poll"), F.max("last_poll"), F.max("last_landed")
    change.replace(
        ROUTER_WATERMARKS,
        union_all(database.read(ROUTER_WATERMARKS), poll_ranges)
        .groupBy(*ROUTER_KEYS)
        .agg(*agg_exprs)
        .toDF(*poll_ranges.columns),
    )
