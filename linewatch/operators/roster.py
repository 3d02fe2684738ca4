"""The offline roster as an event log. Polls applied out of order give the same result as in time order.

A session's observations form runs of consecutive polls. A departure is logged where a run ends and a return where one
begins, so the log grows with churn rather than with the number of sessions. Each new poll falls into a gap in its
router's applied polls: after the latest one or, if it arrives late, between two. A late poll may split or extend any
run in its gap, so it voids the departures logged across that gap. They are then recomputed from the gap's two
boundary polls and the polls between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    when,
)

from linewatch.functions.text import coalesce_empty
from linewatch.network import HUAWEI, ROUTER_KEYS, ROUTER_LOGIN_KEYS, ROUTER_POLL_KEYS
from linewatch.operators.keyed import join_lookup, get_latest_per_key, union_all
from linewatch.operators.sessions import SESSION_FIELDS
from linewatch.operators.timelines import (
    poll_order_window,
    in_previous_poll,
    missing_from_next_poll,
    number_polls,
)

DEPARTED = "departed"
RETURNED = "returned"
VOIDED = "voided"
GAP_KEYS = [*ROUTER_KEYS, "before_ts"]
# A departure occurs between the last poll with the session (`seen_ts`) and the first without it (`event_ts`).
STEP_KEYS = [*ROUTER_KEYS, "seen_ts", "event_ts"]


def initial_state_ts() -> Column:
    """Return the sentinel timestamp of a router's initial state, which is treated as a poll before all others."""
    return expr("timestamp_ntz '1900-01-01 00:00:00'")


def position_pending_polls(
    available_polls: DataFrame, applied_polls: DataFrame
) -> DataFrame:
    """Return the polls not yet applied, with the times of the nearest applied polls: `before_ts` and `after_ts`.

    `after_ts` is null unless the poll is late. `is_newest` marks the router's latest poll, which defines the online list.
    """
    combined = union_all(
        available_polls.select(*ROUTER_POLL_KEYS),
        applied_polls.selectExpr(*ROUTER_POLL_KEYS, "poll_ts as applied_ts"),
    )
    polls = (
        combined.repartition(*ROUTER_KEYS)
        .groupBy(*ROUTER_POLL_KEYS)
        .agg(F.max("applied_ts").alias("applied_ts"))
    )
    router_window = Window.partitionBy(*ROUTER_KEYS)
    position_cols = {
        "before_ts": coalesce(
            F.max("applied_ts").over(router_window.orderBy("poll_ts")),
            initial_state_ts(),
        ),
        "after_ts": F.min("applied_ts").over(router_window.orderBy(desc("poll_ts"))),
        "is_newest": is_newest(),
    }
    return (
        polls.withColumns(position_cols).where("applied_ts is null").drop("applied_ts")
    )


def position_appended_polls(polls: DataFrame, latest_applied_ts: Column) -> DataFrame:
    """Like `position_pending_polls`, for polls known to follow all applied ones. Requires an `is_newest` column."""
    before_ts = coalesce(latest_applied_ts, initial_state_ts())
    after_ts = lit(None).cast("timestamp_ntz")
    return polls.select(
        *ROUTER_POLL_KEYS,
        before_ts.alias("before_ts"),
        after_ts.alias("after_ts"),
        "is_newest"
    )


def position_initial_polls(polls: DataFrame) -> DataFrame:
    """Like `position_pending_polls`, for routers that start from their initial state."""
    return position_appended_polls(
        polls.withColumn("is_newest", is_newest()), initial_state_ts()
    )


def is_newest() -> Column:
    return col("poll_ts") == F.max("poll_ts").over(Window.partitionBy(*ROUTER_KEYS))


def build_log_entries(
    pending_polls: DataFrame,
    sessions: DataFrame,
    boundary_sessions: DataFrame,
    purge_vendors: Sequence[str],
) -> DataFrame:
    """Build log entries for the positioned polls from their `sessions` and those of the adjacent applied polls.

    Huawei sessions are keyed by SNMP index and depart as of the time last seen. MikroTik sessions are keyed by
    login and depart as of the first poll without them. Returns are logged only for `purge_vendors`.
    """
    gap_poll_ts = explode(array("before_ts", "poll_ts", "after_ts")).alias("poll_ts")
    polls = number_polls(
        pending_polls.select(*GAP_KEYS, gap_poll_ts)
        .dropna()
        .repartition(*GAP_KEYS)
        .distinct(),
        GAP_KEYS,
    )
    is_huawei = col("vendor") == HUAWEI
    run_keys = [*GAP_KEYS, "session"]
    continues_run = in_previous_poll(run_keys) & (
        lag("login").over(poll_order_window(run_keys)) == col("login")
    )
    # The initial state may list a login as both online and offline, so every session in the first poll is a return.
    is_return = (col("previous_ts") == initial_state_ts()) | (
        isnotnull("previous_ts") & ~continues_run
    )
    events = array(
        when(missing_from_next_poll(run_keys), DEPARTED),
        when(col("vendor").isin(*purge_vendors) & is_return, RETURNED),
    )
    flagged = (
        _deduplicate_sessions(sessions, boundary_sessions)
        .join(polls, ROUTER_POLL_KEYS)
        .withColumn("events", events)
    )
    is_departure = col("event") == DEPARTED
    entries = flagged.withColumn("event", explode("events")).where("event is not null")
    entries = entries.withColumns(
        {
            "seen_ts": col("poll_ts"),
            "event_ts": when(is_departure, col("next_ts")).otherwise(col("poll_ts")),
            "created_at": when(is_departure & ~is_huawei, col("next_ts")).otherwise(
                col("created_at")
            ),
            "vlan": when(is_huawei, coalesce_empty("vlan")).otherwise(col("vlan")),
        }
    ).select(*STEP_KEYS, "event", "row_id", *SESSION_FIELDS, "created_at")
    if HUAWEI in purge_vendors:
        # A login that loses one index but keeps another is still online, and no new run starts to log a return.
        online_logins = (
            union_all(sessions, boundary_sessions)
            .selectExpr(*ROUTER_LOGIN_KEYS, "poll_ts as event_ts")
            .distinct()
        )
        online_logins = online_logins.withColumn("event", lit(DEPARTED))
        entries = entries.join(online_logins, online_logins.columns, "left_anti")
    voided_gaps = pending_polls.where("after_ts is not null").selectExpr(
        *ROUTER_KEYS, "before_ts as seen_ts", "after_ts as event_ts"
    )
    return union_all(entries, voided_gaps.withColumn("event", lit(VOIDED)))


def build_initial_entries(roster: DataFrame) -> DataFrame:
    """Convert an imported roster to departure entries that precede all polls."""
    return roster.withColumns(
        {
            "event": lit(DEPARTED),
            "seen_ts": initial_state_ts(),
            "event_ts": initial_state_ts(),
        }
    )


def build_return_entries(observations: DataFrame, time_col: str) -> DataFrame:
    return observations.select(
        *ROUTER_LOGIN_KEYS,
        lit(RETURNED).alias("event"),
        col(time_col).alias("event_ts")
    )


def open_departures(log: DataFrame) -> DataFrame:
    """Return the current roster: departures that no late poll has voided and whose login has not returned since."""
    valid_departures = _filter_events(log, DEPARTED).join(
        _filter_events(log, VOIDED).select(*STEP_KEYS), STEP_KEYS, "left_anti"
    )
    latest_returns = get_latest_returns(log).selectExpr(
        *ROUTER_LOGIN_KEYS, "event_ts as returned_ts"
    )
    still_offline = join_lookup(
        valid_departures, latest_returns, ROUTER_LOGIN_KEYS, "left"
    ).where("returned_ts is null or returned_ts < event_ts")
    return still_offline.select(*log.columns)


def get_latest_returns(log: DataFrame) -> DataFrame:
    latest_returns = (
        _filter_events(log, RETURNED)
        .groupBy(*ROUTER_LOGIN_KEYS)
        .agg(F.max("event_ts").alias("event_ts"))
    )
    return build_return_entries(latest_returns, "event_ts")


def compacted_log(log: DataFrame) -> DataFrame:
    """Compact the log to the open departures and each login's latest return.

    The return is retained to close any earlier departure that a late poll may still reveal.
    """
    return union_all(open_departures(log), get_latest_returns(log))


def _filter_events(log: DataFrame, event: str) -> DataFrame:
    return log.where(col("event") == event)


def _deduplicate_sessions(
    sessions: DataFrame, boundary_sessions: DataFrame
) -> DataFrame:
    """Keep the row with the highest `row_id` per poll and `session`. Polled Huawei sessions are already unique."""
    is_huawei = col("vendor") == HUAWEI
    session_key = when(is_huawei, col("snmp_index").cast("string")).otherwise(
        col("login")
    )
    polled_sessions = sessions.withColumns(
        {"created_at": col("poll_ts"), "session": session_key}
    )
    to_deduplicate = union_all(
        polled_sessions.where(~is_huawei),
        boundary_sessions.withColumn("session", session_key),
    )
    return union_all(
        polled_sessions.where(is_huawei),
        get_latest_per_key(to_deduplicate, [*ROUTER_POLL_KEYS, "session"], "row_id"),
    )
