"""Physical ports, their hardware entities and their optical power levels.

`string_varbinds` is the output of `extract_string_varbinds` for a poll's name, alias and entity walks.
Windows over readings are partitioned by port, so they hold one row per poll regardless of router size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bround,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    floor,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    regr_intercept,
    regr_slope,
    sort_array,
    struct,
    when,
)

from linewatch.functions.columns import latest_non_null
from linewatch.functions.text import cast_if_matches
from linewatch.functions.times import DAY, exact_seconds_between
from linewatch.network import POLL_KEYS, Oid
from linewatch.operators.captures import limit_capture_lines
from linewatch.operators.keyed import join_lookup, union_all
from linewatch.operators.ordered import LINES_PER_BLOCK, running_total
from linewatch.operators.snmp import deduplicate_varbinds
from linewatch.scratch import checkpointed

INVENTORY_WALKS = (Oid.IF_NAME, Oid.IF_ALIAS, Oid.ENTITY_NAME)
ENTITY_KEYS = ["device", "ent_index"]

# Regex that matches physical port names, and the SNMP types in which modules report their power.
PHYSICAL_PORT_PATTERN = "40GE|100GE|XG|Gi|25GE"
POWER_TYPES = ("STRING", "INTEGER", "Counter32", "Counter64", "Gauge32")
NO_LIGHT_DBM = -40
# Walks limited to at most this many lines are paired using arrays in a single row per poll.
SHORT_WALK_LINES = 256


def power_readings(varbinds: DataFrame) -> DataFrame:
    """Parse RX and TX power in dBm per poll and entity. `error` gives the reason a reading is invalid."""
    is_known_type = col("value_type").isin(*POWER_TYPES)
    hundredths_dbm = bround(
        cast_if_matches("value", r"[+-]?\d{1,20}(?:\.\d{1,9})?", "decimal(29,9)"), 0
    )
    return (
        deduplicate_varbinds(varbinds)
        .withColumn(
            "power", when(is_known_type, (hundredths_dbm * expr("0.01")).cast("double"))
        )
        .select(
            *POLL_KEYS,
            col("index").alias("ent_index"),
            when(col("target") == Oid.OPTICAL_RX, "RX")
            .otherwise("TX")
            .alias("direction"),
            "power",
            when(~is_known_type, "type").when(isnull("power"), "value").alias("error"),
        )
    )


def physical_ports(
    string_varbinds: DataFrame, target: str, pattern: str = PHYSICAL_PORT_PATTERN
) -> DataFrame:
    """Filter the name or entity walk given by `target` to the varbinds that name a physical port."""
    return string_varbinds.where((col("target") == target) & col("text").rlike(pattern))


def port_aliases(ports: DataFrame, string_varbinds: DataFrame) -> DataFrame:
    """Return all alias varbinds for each port, with `port_line` as the sort key for port order."""
    aliases = string_varbinds.where(col("target") == Oid.IF_ALIAS)
    return ports.select(*POLL_KEYS, "index", col("line_no").alias("port_line")).join(
        aliases, [*POLL_KEYS, "index"]
    )


def inventory_by_position(
    string_varbinds: DataFrame, pattern: str = PHYSICAL_PORT_PATTERN
) -> DataFrame:
    """Zip each poll's ports, aliases and entities by position, truncating to the shortest list.

    Existing item templates rely on this pairing, though it mismatches ports when the walks differ in
    order. Row numbers are computed in blocks of lines, so a walk may be of any length.
    """
    string_varbinds = checkpointed(string_varbinds.distinct())
    ports, modules = (
        physical_ports(string_varbinds, target, pattern)
        for target in (Oid.IF_NAME, Oid.ENTITY_NAME)
    )
    combined = union_all(ports, port_aliases(ports, string_varbinds), modules)
    with_sort_key = combined.withColumn(
        "place", struct(coalesce("port_line", "line_no").alias("line"), "line_no")
    )
    block = floor(col("place.line") / LINES_PER_BLOCK)

    def get_walk_value(target: str, column: str) -> Column:
        return F.max(when(col("target") == target, col(column)))

    return (
        running_total(
            with_sort_key, [*POLL_KEYS, "target"], "place", block, lit(1), "ordinal"
        )
        .groupBy(*POLL_KEYS, col("ordinal").cast("int").alias("ordinal"))
        .agg(
            get_walk_value(Oid.IF_ALIAS, "index").alias("if_index"),
            get_walk_value(Oid.IF_NAME, "text").alias("if_name"),
            get_walk_value(Oid.IF_ALIAS, "text").alias("if_alias"),
            get_walk_value(Oid.ENTITY_NAME, "index").alias("ent_index"),
            get_walk_value(Oid.ENTITY_NAME, "text").alias("ent_name"),
        )
        .dropna()
    )


def truncated_inventory_by_position(
    string_varbinds: DataFrame,
    line_limit: int | None,
    pattern: str = PHYSICAL_PORT_PATTERN,
) -> DataFrame:
    """Compute `inventory_by_position` over the first `line_limit` lines of each walk.

    A small limit bounds the size of a poll, so a single shuffle is enough.
    """
    string_varbinds = limit_capture_lines(string_varbinds, line_limit)
    if line_limit is None or line_limit > SHORT_WALK_LINES:
        return inventory_by_position(string_varbinds, pattern)

    def collect_walk(target: str) -> Column:
        return sort_array(
            collect_set(
                when(col("target") == target, struct("line_no", "index", "text"))
            )
        )

    port_varbinds = string_varbinds.where(
        (col("target") == Oid.IF_ALIAS) | col("text").rlike(pattern)
    )
    polls = (
        port_varbinds.groupBy(*POLL_KEYS)
        .agg(*map(collect_walk, INVENTORY_WALKS))
        .toDF(*POLL_KEYS, "ports", "aliases", "modules")
    )
    aliases_in_port_order = expr(
        "flatten(transform(ports, port -> filter(aliases, alias -> alias.index = port.index)))"
    )
    zipped = arrays_zip("ports", aliases_in_port_order.alias("aliases"), "modules")
    return (
        polls.select(*POLL_KEYS, posexplode(zipped).alias("place", "nth"))
        .selectExpr(
            *POLL_KEYS,
            "place + 1 as ordinal",
            "nth.aliases.index as if_index",
            "nth.ports.text as if_name",
            "nth.aliases.text as if_alias",
            "nth.modules.index as ent_index",
            "nth.modules.text as ent_name",
        )
        .dropna()
    )


def inventory_by_name(
    string_varbinds: DataFrame, pattern: str = PHYSICAL_PORT_PATTERN
) -> DataFrame:
    """Match each physical port to its alias by index and to the first entity with the same name."""

    def get_walk_line_no(target: str) -> Column:
        return when(col("target") == target, col("line_no"))

    ports = (
        string_varbinds.where(col("target").isin(Oid.IF_NAME, Oid.IF_ALIAS))
        .groupBy(*POLL_KEYS, col("index").alias("if_index"))
        .agg(
            max_by("text", get_walk_line_no(Oid.IF_NAME)).alias("if_name"),
            max_by("text", get_walk_line_no(Oid.IF_ALIAS)).alias("if_alias"),
        )
        .where(col("if_name").rlike(pattern))
    )
    entities = (
        string_varbinds.where(col("target") == Oid.ENTITY_NAME)
        .groupBy(*POLL_KEYS, "index")
        .agg(
            max_by("text", "line_no").alias("if_name"),
            F.max("line_no").alias("line_no"),
        )
        .groupBy(*POLL_KEYS, "if_name")
        .agg(min_by("index", "line_no").alias("ent_index"))
    )
    matched = join_lookup(ports, entities, [*POLL_KEYS, "if_name"], "left")
    return matched.select(*POLL_KEYS, "if_index", "if_name", "if_alias", "ent_index")


def find_pairing_errors(by_name: DataFrame, by_position: DataFrame) -> DataFrame:
    """Return the ports that positional pairing `missed` or `mispaired` with a differently named entity."""
    positional_pairs = by_position.groupBy(*POLL_KEYS, "if_name").agg(
        min_by("ent_name", "ordinal").alias("paired_with")
    )
    return (
        join_lookup(by_name, positional_pairs, [*POLL_KEYS, "if_name"], "left")
        .where("not paired_with <=> if_name")
        .withColumn(
            "finding", when(isnull("paired_with"), "missed").otherwise("mispaired")
        )
        .select("device", "if_index", "if_name", "ent_index", "paired_with", "finding")
    )


def with_power_levels(ports: DataFrame, readings: DataFrame) -> DataFrame:
    """Add each port's latest valid RX and TX power and its minimum RX power."""
    rx, tx = (
        when(col("direction") == direction, col("power")) for direction in ("RX", "TX")
    )
    levels = readings.groupBy(*ENTITY_KEYS).agg(
        latest_non_null(rx, "poll_ts").alias("rx_power"),
        F.max(when(rx.isNotNull(), col("poll_ts"))).alias("rx_at"),
        latest_non_null(tx, "poll_ts").alias("tx_power"),
        F.min(rx).alias("min_rx_power"),
    )
    return join_lookup(ports, levels, ENTITY_KEYS, "left").select(
        "device",
        "if_index",
        "if_name",
        "if_alias",
        "ent_index",
        "rx_power",
        "rx_at",
        "tx_power",
        "min_rx_power",
    )


def fit_rx_power_trends(rx_readings: DataFrame, min_readings: int) -> DataFrame:
    """Fit a least-squares line over time to each port's RX readings above `NO_LIGHT_DBM`.

    Time is measured relative to the port's latest such reading, so the intercept is the fitted current level.
    """
    latest_poll_ts = F.max("poll_ts").over(Window.partitionBy(*ENTITY_KEYS))
    slope = when(F.min("power") == F.max("power"), 0.0).otherwise(
        regr_slope("power", "days")
    )
    return (
        rx_readings.where(col("power") > NO_LIGHT_DBM)
        .withColumn(
            "days",
            exact_seconds_between(latest_poll_ts, "poll_ts").cast("double") / DAY,
        )
        .groupBy(*ENTITY_KEYS)
        .agg(
            count("*").alias("readings"),
            avg("power").alias("mean_power"),
            slope.alias("slope_db_per_day"),
            regr_intercept("power", "days").alias("fitted_last"),
        )
        .where(col("readings") >= min_readings)
    )


def low_light_alarms(
    rx_readings: DataFrame, raise_threshold: float, clear_threshold: float
) -> DataFrame:
    """Detect low RX power alarms with hysteresis. Expects one row per port and poll, and no alarm active initially.

    Readings at or above `clear_threshold` split a port's series into segments. Each segment has at most
    one alarm, starting at its first reading below `raise_threshold`. The `readings` column gives the
    number of readings that each input row represents.
    """
    if clear_threshold < raise_threshold:
        raise ValueError(
            "An alarm can't clear at a lower power than the one that raises it."
        )
    power, poll_ts = col("power"), col("poll_ts")
    port_window = Window.partitionBy(*ENTITY_KEYS)
    cleared_at = F.min(when(power >= clear_threshold, poll_ts)).over(
        port_window.orderBy(poll_ts.desc())
    )
    raised_at = F.min(when(power < raise_threshold, poll_ts)).over(
        Window.partitionBy(*ENTITY_KEYS, "cleared_at")
    )
    return (
        rx_readings.withColumn("cleared_at", cleared_at)
        .withColumn("raised_at", raised_at)
        .where((poll_ts >= col("raised_at")) & (power < clear_threshold))
        .groupBy(*ENTITY_KEYS, "raised_at", "cleared_at")
        .agg(F.sum("readings").alias("readings"), F.min("power").alias("min_power"))
    )
