"""Presence analytics: which logins were online, on which router and when.

A *timeline* is the presence log joined to its router's numbered polls. A *drop* is a login that is
present at one successful poll and absent at the next; it has the later poll's time and the earlier VLAN.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    grouping_id,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from linewatch.functions.columns import coalesce_zero, to_wide_decimal
from linewatch.functions.listings import uptime_seconds
from linewatch.functions.text import null_if_empty
from linewatch.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    day_of,
    epoch_micros,
    seconds_between,
)
from linewatch.network import ROUTER_KEYS, ROUTER_LOGIN_KEYS, ROUTER_POLL_KEYS
from linewatch.operators.keyed import join_lookup, top_n_per_key, union_all
from linewatch.operators.ordered import as_of_join, find_overlap_deltas, spans_to_deltas
from linewatch.operators.timelines import (
    poll_order_window,
    in_previous_poll,
    missing_from_next_poll,
    aggregate_consecutive_runs,
)
from linewatch.scratch import checkpointed, written

# `poll_no` refers to the last poll before the drop.
INCIDENT_KEYS = [*ROUTER_KEYS, "vlan", "dropped_at", "poll_no"]
INITIAL_LOOKAHEAD_POLLS = 4
LOOKAHEAD_GROWTH_FACTOR = 8


def login_presence(sessions: DataFrame) -> DataFrame:
    """Return one row per router, poll and non-empty login, with the VLAN and age of its last listed session."""
    logins = (
        sessions.where("login != ''")
        .groupBy(*ROUTER_POLL_KEYS, "login")
        .agg(
            count_distinct("row_id").alias("sessions"),
            *(
                max_by(name, "row_id").alias(name)
                for name in ("vlan", "connection_time", "uptime")
            ),
        )
    )
    age = coalesce(
        uptime_seconds("uptime"),
        when(col("connection_time") > 0, col("connection_time")),
    )
    return logins.select(
        *ROUTER_POLL_KEYS,
        "login",
        "sessions",
        null_if_empty("vlan").alias("vlan"),
        age.alias("age_s"),
    )


def with_drop_flag(timeline: DataFrame) -> DataFrame:
    """Add `dropped`: whether the login is absent at the router's next successful poll."""
    return timeline.withColumn("dropped", missing_from_next_poll(ROUTER_LOGIN_KEYS))


def login_drops(timeline: DataFrame) -> DataFrame:
    """Return (vendor, device, login, dropped_at, vlan) for every drop."""
    return (
        with_drop_flag(timeline)
        .where("dropped")
        .select(*ROUTER_LOGIN_KEYS, col("next_ts").alias("dropped_at"), "vlan")
    )


def presence_changes(timeline: DataFrame) -> DataFrame:
    """Return (vendor, device, login, event_ts, event, vlan) rows: `up` when a login appears, `down` when it drops."""
    flagged = with_drop_flag(timeline).withColumn(
        "appeared", ~in_previous_poll(ROUTER_LOGIN_KEYS)
    )
    events_expr = "stack(2, poll_ts, 'up', appeared, next_ts, 'down', dropped) as (event_ts, event, happened)"
    return (
        flagged.selectExpr(*ROUTER_LOGIN_KEYS, events_expr, "vlan")
        .where("happened")
        .drop("happened")
    )


def online_spans(timeline: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each login's runs of consecutive successful polls on a router."""
    return aggregate_consecutive_runs(timeline, ROUTER_LOGIN_KEYS, *aggregates)


def find_login_outages(timeline: DataFrame) -> DataFrame:
    """Match every drop to the next time its login was seen on any router."""
    flagged = checkpointed(
        with_drop_flag(timeline).select(
            *ROUTER_POLL_KEYS, "login", "vlan", "next_ts", "dropped"
        )
    )
    drops = flagged.where("dropped").selectExpr(
        *ROUTER_LOGIN_KEYS, "next_ts as dropped_at", "vlan"
    )
    observations = flagged.selectExpr(
        "login", "poll_ts as returned_at", "device as returned_device"
    )
    matched = as_of_join(
        drops, observations, ["login"], "dropped_at", "returned_at", forward=True
    )
    outage_s = seconds_between("dropped_at", "returned_at").alias("outage_s")
    return matched.select(
        *ROUTER_LOGIN_KEYS,
        "dropped_at",
        "vlan",
        "returned_at",
        "returned_device",
        outage_s,
    )


def daily_availability(timeline: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute, per login and day, the share of its router's successful polls in which it was online.

    Polls before the login was first seen are excluded. Each span, together with the absence after it, covers
    a range of poll numbers, and so does each day of a router. The counts are the overlaps of those ranges.
    """
    span_window = Window.partitionBy(*ROUTER_LOGIN_KEYS).orderBy("first_no")
    spans = online_spans(
        timeline, F.min("poll_no").alias("first_no"), F.max("poll_no").alias("last_no")
    )
    spans = spans.select(
        *ROUTER_LOGIN_KEYS,
        "first_no",
        "last_no",
        (lead("first_no").over(span_window) - 1).alias("absent_through"),
        day_of("first_seen").alias("first_day"),
        day_of(lead("first_seen").over(span_window)).alias("return_day"),
    )
    router_days = polls.groupBy(*ROUTER_KEYS, day_of("poll_ts").alias("day")).agg(
        F.min("poll_no").alias("day_from"), F.max("poll_no").alias("day_to")
    )
    final_days = polls.where("next_ts is null").select(
        *ROUTER_KEYS, day_of("poll_ts").alias("final_day")
    )

    def count_polls_through(end_col: str) -> Column:
        overlap = least(end_col, "day_to") - greatest("first_no", "day_from") + 1
        return F.sum(greatest(overlap, lit(0)))

    return (
        join_lookup(spans, final_days, ROUTER_KEYS)
        .withColumn(
            "day", explode(sequence("first_day", coalesce("return_day", "final_day")))
        )
        .transform(join_lookup, router_days, [*ROUTER_KEYS, "day"])
        .groupBy(*ROUTER_LOGIN_KEYS, "day")
        .agg(
            count_polls_through("absent_through").alias("polls"),
            count_polls_through("last_no").alias("online_polls"),
            (
                count_polls_through("last_no") / count_polls_through("absent_through")
            ).alias("availability"),
            count_if(
                (col("last_no") + 1).between(col("day_from"), col("day_to"))
            ).alias("drops"),
        )
    )


def top_flapping_logins(
    drops: DataFrame, window_s: int, min_drops: int, top_n: int
) -> DataFrame:
    """Return each router's `top_n` logins with the most drops within any window of `window_s` seconds."""
    drop_window = Window.partitionBy(*ROUTER_LOGIN_KEYS).orderBy(
        epoch_micros("dropped_at")
    )
    trailing_window = drop_window.rangeBetween(1 - window_s * MICROS_PER_SECOND, 0)
    peaks = (
        drops.withColumn("recent", count("*").over(trailing_window))
        .groupBy(*ROUTER_LOGIN_KEYS)
        .agg(
            F.max("recent").alias("peak_drops"),
            min_by("dropped_at", struct(-col("recent"), "dropped_at")).alias("peak_at"),
            count("*").alias("total_drops"),
        )
        .where(col("peak_drops") >= min_drops)
    )
    ranked = top_n_per_key(
        peaks, ROUTER_KEYS, [desc("peak_drops"), desc("total_drops"), "login"], top_n
    )
    return ranked.select(
        *ROUTER_KEYS, "place", "login", "peak_drops", "peak_at", "total_drops"
    )


def compute_churn(timeline: DataFrame, polls: DataFrame) -> DataFrame:
    """Count the online, first-time, returned, newly dropped and offline logins at each poll."""
    is_new = lag("poll_no").over(poll_order_window(ROUTER_LOGIN_KEYS)).isNull()
    counts = (
        timeline.select(
            *ROUTER_POLL_KEYS,
            is_new.alias("is_new"),
            in_previous_poll(ROUTER_LOGIN_KEYS).alias("has_stayed"),
        )
        .groupBy(*ROUTER_POLL_KEYS)
        .agg(
            count("*").alias("online"),
            count_if("is_new").alias("first_time"),
            count_if("has_stayed").alias("stayed"),
        )
    )
    poll_counts = polls.join(counts, ROUTER_POLL_KEYS, "left").fillna(
        0, subset=["online", "first_time", "stayed"]
    )
    return poll_counts.select(
        *ROUTER_POLL_KEYS,
        "online",
        "first_time",
        expr("online - first_time - stayed").alias("returned"),
        (
            lag("online", 1, 0).over(poll_order_window(ROUTER_KEYS)) - col("stayed")
        ).alias("dropped"),
        (
            F.sum("first_time").over(poll_order_window(ROUTER_KEYS)) - col("online")
        ).alias("offline"),
    )


def detect_mass_drops(
    timeline: DataFrame, min_dropped: int, min_share: float
) -> DataFrame:
    """Find polls at which a large share of a VLAN dropped, and the first poll with half of those logins back online.

    The recovery search uses an exponentially growing lookahead and excludes incidents once they are resolved,
    so an incident's cost depends on its duration rather than on the length of the history after it.
    """
    flagged = written(
        with_drop_flag(timeline).select(
            *ROUTER_POLL_KEYS,
            "poll_no",
            "login",
            "vlan",
            col("next_ts").alias("dropped_at"),
            "dropped",
            (~in_previous_poll(ROUTER_LOGIN_KEYS)).alias("arrived"),
        )
    )
    last_arrivals = (
        flagged.where("arrived")
        .groupBy(*ROUTER_KEYS)
        .agg(F.max("poll_no").alias("last_arrival"))
    )
    incidents = written(
        flagged.where("vlan is not null and dropped_at is not null")
        .groupBy(*INCIDENT_KEYS)
        .agg(count("*").alias("online_before"), count_if("dropped").alias("dropped"))
        .where(
            (col("dropped") >= max(min_dropped, 1))
            & (expr("dropped / online_before") >= min_share)
        )
        .transform(join_lookup, last_arrivals, ROUTER_KEYS)
    )
    resolved, lookahead = [], INITIAL_LOOKAHEAD_POLLS
    while True:
        with_recovery = written(
            incidents.join(
                _find_recoveries(incidents, flagged, lookahead), INCIDENT_KEYS, "left"
            )
        )
        is_resolved = expr(
            f"recovered_at is not null or poll_no + {lookahead} >= last_arrival"
        )
        resolved.append(with_recovery.where(is_resolved))
        incidents = with_recovery.where(~is_resolved).drop("recovered_at")
        lookahead = lookahead * LOOKAHEAD_GROWTH_FACTOR
        if incidents.isEmpty():
            return union_all(*resolved).drop("poll_no", "last_arrival")


def reconnects_between_polls(timeline: DataFrame) -> DataFrame:
    """Find logins with a single session in two consecutive polls, where the later session started between them."""
    was_single = in_previous_poll(ROUTER_LOGIN_KEYS) & (
        lag("sessions").over(poll_order_window(ROUTER_LOGIN_KEYS)) == 1
    )
    started_at = add_seconds("poll_ts", -col("age_s"))
    return (
        timeline.withColumn("was_single", was_single)
        .where("was_single and sessions = 1")
        .where(col("age_s") < seconds_between("previous_ts", "poll_ts"))
        .select(
            *ROUTER_LOGIN_KEYS,
            "poll_ts",
            "previous_ts",
            "age_s",
            started_at.alias("started_at"),
        )
    )


def find_concurrent_logins(timeline: DataFrame) -> DataFrame:
    """Find logins with multiple sessions on one router, or with overlapping spans on different routers."""
    spans = checkpointed(
        online_spans(timeline, F.max("sessions").alias("max_sessions"))
    )
    overlap_deltas = find_overlap_deltas(
        spans_to_deltas(spans, ["login"], "first_seen", "last_seen"), ["login"], 2
    )
    overlap_micros = F.sum(-col("change") * to_wide_decimal(epoch_micros("at")))
    overlaps = overlap_deltas.groupBy("login").agg(
        floor(overlap_micros / MICROS_PER_SECOND).cast("bigint").alias("overlap_s")
    )
    return (
        spans.groupBy("login")
        .agg(
            count_distinct(*ROUTER_KEYS).alias("routers"),
            F.max("max_sessions").alias("max_sessions"),
        )
        .join(overlaps, "login", "left")
        .select("login", "routers", "max_sessions", coalesce_zero("overlap_s"))
        .where("max_sessions > 1 or overlap_s > 0")
    )


def online_totals(current_presence: DataFrame) -> DataFrame:
    """Count sessions and distinct logins by VLAN, router, vendor and network. The network row always exists."""
    # A grouping id has one bit per rolled-up column. A rollup of empty input returns no rows, hence `placeholder_row`.
    levels = create_map(
        *map(lit, (0b000, "vlan", 0b001, "router", 0b011, "vendor", 0b111, "network"))
    )
    placeholder_row = current_presence.sparkSession.range(1).select(
        lit(0).alias("sessions")
    )
    return (
        union_all(
            current_presence.select(*ROUTER_LOGIN_KEYS, "vlan", "sessions"),
            placeholder_row,
        )
        .rollup(*ROUTER_KEYS, "vlan")
        .agg(
            levels[grouping_id().cast("int")].alias("level"),
            F.sum("sessions").alias("sessions"),
            count_distinct("login").alias("logins"),
        )
        .where("logins > 0 or level = 'network'")
        .select("level", *ROUTER_KEYS, "vlan", "sessions", "logins")
    )


def login_status(timeline: DataFrame) -> DataFrame:
    """Return each login's status at its router's latest successful poll, with its last-seen time and drop count."""
    return (
        with_drop_flag(timeline)
        .groupBy(*ROUTER_LOGIN_KEYS)
        .agg(
            when(F.max(isnull("next_ts")), "online")
            .otherwise("offline")
            .alias("status"),
            F.max("poll_ts").alias("last_seen"),
            max_by("vlan", "poll_no").alias("vlan"),
            count_if("dropped").alias("drops"),
        )
    )


def _find_recoveries(
    incidents: DataFrame, flagged: DataFrame, lookahead: int
) -> DataFrame:
    """Return `recovered_at` for the incidents that recover within `lookahead` polls.

    The range join bins poll numbers by `lookahead`, so each incident only needs two adjacent bins.
    """
    deltas = union_all(
        flagged.where("arrived").selectExpr(
            *ROUTER_LOGIN_KEYS, "poll_no as at_no", "poll_ts as at", "1 as change"
        ),
        flagged.where("dropped").selectExpr(
            *ROUTER_LOGIN_KEYS,
            "poll_no + 1 as at_no",
            "dropped_at as at",
            "-1 as change",
        ),
    )
    affected_logins = (
        flagged.where("dropped")
        .select(*INCIDENT_KEYS, "login")
        .join(incidents, INCIDENT_KEYS)
    )
    return (
        affected_logins.withColumn(
            "range",
            expr(
                f"explode(array(poll_no div {lookahead}, poll_no div {lookahead} + 1))"
            ),
        )
        .join(
            deltas.withColumn("range", expr(f"at_no div {lookahead}")),
            [*ROUTER_LOGIN_KEYS, "range"],
        )
        .where(f"at > dropped_at and at_no <= poll_no + {lookahead}")
        .groupBy(*INCIDENT_KEYS, "dropped", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "back",
            F.sum("change").over(Window.partitionBy(*INCIDENT_KEYS).orderBy("at")),
        )
        .where("2 * back >= dropped")
        .groupBy(*INCIDENT_KEYS)
        .agg(F.min("at").alias("recovered_at"))
    )
