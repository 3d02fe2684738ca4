"""Reconcile the online list and the offline roster with session polls.

Any number of polls can be applied in one batch, with the same result as applying them sequentially.
`polls` are (vendor, device, poll_ts) rows and `sessions` is their `extract_sessions_for_polls` output.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    when,
)

from linewatch.functions.text import coalesce_empty
from linewatch.functions.times import DAY, seconds_between
from linewatch.network import (
    HUAWEI,
    MIKROTIK,
    ROUTER_KEYS,
    ROUTER_LOGIN_KEYS,
    ROUTER_POLL_KEYS,
)
from linewatch.operators.captures import get_latest_polls
from linewatch.operators.keyed import (
    join_lookup,
    get_latest_per_key,
    matching,
    replace_snapshot,
    union_all,
)
from linewatch.operators.timelines import (
    poll_order_window,
    missing_from_next_poll,
    number_polls,
)

# Exclusive upper bounds, in seconds, of the age groups on the offline roster.
AGE_GROUPS = {"under_1d": DAY, "under_7d": 7 * DAY, "under_30d": 30 * DAY}


class SessionState(NamedTuple):
    """The online list, where `created_at` means last seen, and the offline roster, where it means offline since."""

    online: DataFrame
    offline: DataFrame

    @classmethod
    def split(cls, df: DataFrame) -> "SessionState":
        """Build the state by splitting a DataFrame on its `status` column."""
        return cls(
            *(
                df.where(col("status") == status).drop("status")
                for status in cls._fields
            )
        )

    def rows(self) -> DataFrame:
        """Union the online and offline rows into one DataFrame with a `status` column."""
        return union_all(
            *(
                df.withColumn("status", lit(status))
                for status, df in self._asdict().items()
            )
        )

    def where(self, condition: Column) -> "SessionState":
        return SessionState(self.online.where(condition), self.offline.where(condition))


def departures_by_index(
    sessions: DataFrame, polls: DataFrame, online: DataFrame | None = None
) -> DataFrame:
    """Find Huawei departures: sessions whose SNMP index is missing from the next poll.

    `created_at` is when the session was last seen.
    `online`, the online list from before the first poll, is treated as an additional poll.
    """
    if online is not None:
        online = get_latest_per_key(online, [*ROUTER_KEYS, "snmp_index"], "row_id")
    return _find_departures(
        _sequence_sessions(sessions, polls, online), "snmp_index"
    ).withColumn("vlan", coalesce_empty("vlan"))


def departures_by_name(
    sessions: DataFrame, polls: DataFrame, online: DataFrame | None = None
) -> DataFrame:
    """Find MikroTik departures: logins that are missing from the next poll.

    `created_at` is when the login was first found missing.
    `online`, the online list from before the first poll, is treated as an additional poll.
    """
    logins = get_latest_per_key(
        _sequence_sessions(sessions, polls, online),
        [*ROUTER_LOGIN_KEYS, "poll_no"],
        "row_id",
    )
    return _find_departures(logins, "login").withColumn(
        "created_at", col("detected_at")
    )


DEPARTURE_RULES = {HUAWEI: departures_by_index, MIKROTIK: departures_by_name}


def update_online_list(
    online: DataFrame, sessions: DataFrame, polls: DataFrame
) -> DataFrame:
    """Replace each polled router's rows with the sessions of its latest poll, which may be empty."""
    latest_polls = get_latest_polls(polls, ROUTER_KEYS)
    current_sessions = matching(
        sessions, latest_polls, ROUTER_POLL_KEYS
    ).withColumnRenamed("poll_ts", "created_at")
    return replace_snapshot(
        online,
        current_sessions.select(*online.columns).distinct(),
        polls.select(*ROUTER_KEYS),
    )


def update_offline_roster(
    roster: DataFrame, departures: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Append the departures to the roster and remove rows whose login has since been seen on the same router."""
    last_online = sessions.groupBy(*ROUTER_LOGIN_KEYS).agg(
        F.max("poll_ts").alias("last_online")
    )
    return (
        join_lookup(
            union_all(roster, departures), last_online, ROUTER_LOGIN_KEYS, "left"
        )
        .where("last_online is null or last_online < detected_at")
        .select(*roster.columns)
    )


def purge_reconnected(state: SessionState) -> DataFrame:
    """Return the roster with a `purged` flag that is true where the login is on its router's online list."""
    online_logins = (
        state.online.select(*ROUTER_LOGIN_KEYS)
        .distinct()
        .withColumn("purged", lit(True))
    )
    return join_lookup(state.offline, online_logins, ROUTER_LOGIN_KEYS, "left").fillna(
        False, subset=["purged"]
    )


def change_counts(
    before: SessionState, departures: DataFrame, after: SessionState
) -> DataFrame:
    """Count, per router and login, the departures and the online and offline rows before and after a change."""
    tables = {
        "online_before": before.online,
        "offline_before": before.offline,
        "departures": departures,
        "online_after": after.online,
        "offline_after": after.offline,
    }
    tagged = union_all(
        *(
            df.select(*ROUTER_LOGIN_KEYS, lit(name).alias("table"))
            for name, df in tables.items()
        )
    )
    return tagged.groupBy(*ROUTER_LOGIN_KEYS).agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )


def roster_ages(state: SessionState, now: Column) -> DataFrame:
    """Count each router's logins that are on the roster and not online, grouped by time offline."""
    offline_logins = (
        state.rows()
        .where("login != ''")
        .groupBy(*ROUTER_LOGIN_KEYS)
        .agg(
            F.max("created_at").alias("since"),
            bool_and(col("status") == "offline").alias("is_gone"),
        )
        .where("is_gone")
        .withColumn("age", seconds_between("since", now))
    )
    age_group = coalesce(
        *(when(col("age") < limit, name) for name, limit in AGE_GROUPS.items()),
        lit("older"),
    )
    return (
        offline_logins.withColumn("age_group", age_group)
        .groupBy(*ROUTER_KEYS)
        .agg(
            count("*").alias("gone"),
            *(
                count_if(col("age_group") == name).alias(name)
                for name in (*AGE_GROUPS, "older")
            ),
            F.min("since").alias("oldest_since"),
        )
    )


def find_index_mismatches(sessions: DataFrame, polls: DataFrame) -> DataFrame:
    """Find departures that are detected only by login (`hidden`) or only by SNMP index (`spurious`)."""
    logins = (
        sessions.join(number_polls(polls, ROUTER_KEYS), ROUTER_POLL_KEYS)
        .withColumn("index_gone", missing_from_next_poll([*ROUTER_KEYS, "snmp_index"]))
        .where("login != ''")
        .groupBy(*ROUTER_LOGIN_KEYS, "poll_no", "next_ts")
        .agg(
            count("*").alias("sessions_before"),
            F.max("index_gone").alias("left_by_index"),
        )
    )
    compared = logins.withColumns(
        {
            "left_by_name": missing_from_next_poll(ROUTER_LOGIN_KEYS),
            "next_sessions": lead("sessions_before").over(
                poll_order_window(ROUTER_LOGIN_KEYS)
            ),
        }
    )
    return compared.where("left_by_name != left_by_index").select(
        "device",
        col("next_ts").alias("detected_at"),
        "login",
        when(col("left_by_name"), "hidden").otherwise("spurious").alias("finding"),
        "sessions_before",
        when(col("left_by_name"), 0)
        .otherwise(col("next_sessions"))
        .alias("sessions_after"),
    )


def _sequence_sessions(
    sessions: DataFrame, polls: DataFrame, online: DataFrame | None
) -> DataFrame:
    """Join sessions to their router's numbered polls, treating the previous online list as poll number 0."""
    numbered_polls = number_polls(polls, ROUTER_KEYS).drop("previous_ts")
    polled_sessions = sessions.join(numbered_polls, ROUTER_POLL_KEYS).withColumnRenamed(
        "poll_ts", "created_at"
    )
    if online is None:
        return polled_sessions
    initial_polls = polls.groupBy(*ROUTER_KEYS).agg(
        lit(0).alias("poll_no"), F.min("poll_ts").alias("next_ts")
    )
    return polled_sessions.unionByName(join_lookup(online, initial_polls, ROUTER_KEYS))


def _find_departures(observations: DataFrame, key: str) -> DataFrame:
    """Return rows whose `key` is missing from the next poll, at `detected_at`. `is_final` means it never reappears."""
    flags = {
        "gone": missing_from_next_poll([*ROUTER_KEYS, key]),
        "is_final": lead("poll_no")
        .over(poll_order_window([*ROUTER_KEYS, key]))
        .isNull(),
    }
    departures = observations.withColumns(flags).where("gone")
    return departures.withColumnRenamed("next_ts", "detected_at").drop(
        "gone", "poll_no"
    )
