"""IP address lease history and conflict detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from linewatch.functions.text import full_match
from linewatch.network import (
    HUAWEI,
    MIKROTIK,
    POLL_KEYS,
    ROUTER_KEYS,
    ROUTER_POLL_KEYS,
    Kind,
)
from linewatch.operators.captures import successful_capture_lines, successful_polls
from linewatch.operators.keyed import matching, union_all
from linewatch.operators.ordered import as_of_join, find_overlap_deltas, spans_to_deltas
from linewatch.operators.sessions import (
    active_addresses,
    assemble_sessions,
    session_polls,
)
from linewatch.operators.timelines import number_polls, aggregate_consecutive_runs
from linewatch.scratch import checkpointed

IPV4_PATTERN = r"\d{1,3}(?:\.\d{1,3}){3}"
UNASSIGNED_ADDRESS = "0.0.0.0"


def address_leases(
    captures: DataFrame, lines: DataFrame, varbinds: DataFrame
) -> DataFrame:
    """Return one lease per run of consecutive polls in which a router listed a login with the same address."""
    huawei = lit(HUAWEI).alias("vendor")
    mikrotik = lit(MIKROTIK).alias("vendor")
    polls = union_all(
        session_polls(captures, [HUAWEI]),
        successful_polls(captures, Kind.PPP_ACTIVE).select(mikrotik, *POLL_KEYS),
    )
    mikrotik_addresses = active_addresses(
        successful_capture_lines(captures, lines, Kind.PPP_ACTIVE)
    )
    assignments = union_all(
        assemble_sessions(varbinds).select(
            huawei, *POLL_KEYS, "login", col("ip_address").alias("address")
        ),
        mikrotik_addresses.select(
            mikrotik, *POLL_KEYS, col("name").alias("login"), "address"
        ),
    )
    is_valid = (
        (col("login") != "")
        & (col("address") != UNASSIGNED_ADDRESS)
        & full_match("address", IPV4_PATTERN)
    )
    observations = (
        assignments.where(is_valid)
        .distinct()
        .join(number_polls(polls, ROUTER_KEYS), ROUTER_POLL_KEYS)
    )
    return aggregate_consecutive_runs(
        observations, [*ROUTER_KEYS, "address", "login"]
    ).withColumnRenamed("ended_at", "released_at")


def find_lease_conflicts(leases: DataFrame) -> DataFrame:
    """Find addresses held by different logins at the same time, and summarize the leases involved.

    One sweep-line pass merges each login's leases, and a second finds the intervals with at least two logins.
    A lease conflicts if and only if it overlaps such an interval, which avoids comparing leases pairwise.
    """
    one_microsecond = expr("INTERVAL 1 MICROSECOND")
    leases = checkpointed(
        leases.select(
            *ROUTER_KEYS,
            "address",
            "login",
            "first_seen",
            "last_seen",
            (col("last_seen") + one_microsecond).alias("end")
        )
    )
    lease_keys = ["address", "login"]
    merged_deltas = checkpointed(
        find_overlap_deltas(
            spans_to_deltas(leases, lease_keys, "first_seen", "end"), lease_keys, 1
        )
    )
    conflict_deltas = checkpointed(find_overlap_deltas(merged_deltas, ["address"], 2))
    conflict_bounds = conflict_deltas.groupBy("address").agg(
        F.min("at").alias("first_conflict"),
        (F.max("at") - one_microsecond).alias("last_conflict"),
    )
    candidate_leases = matching(leases, conflict_deltas, ["address"])
    return (
        as_of_join(candidate_leases, conflict_deltas, ["address"], "last_seen", "at")
        .where("change = 1 or at > first_seen")
        .groupBy("address")
        .agg(
            count("*").alias("leases"),
            count_distinct("login").alias("logins"),
            count_distinct(*ROUTER_KEYS).alias("routers"),
        )
        .join(conflict_bounds, "address")
    )
