"""Build chat messages from alerts and enrich alerts with their preceding samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    format_string,
    isnull,
    lag,
    last,
    least,
    lit,
    max_by,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    when,
)

from linewatch.functions.charts import render_chart_png
from linewatch.functions.columns import coalesce_zero
from linewatch.functions.text import null_if_empty, coalesce_empty
from linewatch.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    epoch_seconds,
    floor_to_multiple,
    seconds_between,
)
from linewatch.network import HUAWEI, ROUTER_KEYS, ROUTER_LOGIN_KEYS, ROUTER_POLL_KEYS
from linewatch.operators.history import between_clocks
from linewatch.operators.keyed import (
    fan_out_join,
    join_lookup,
    get_latest_per_key,
    matching,
)
from linewatch.operators.ordered import as_of_join
from linewatch.scratch import checkpointed

# The item ID pattern in alert messages, and the monitoring system's URL path for that item's last-hour chart.
ITEM_ID_PATTERN = r"Item ID:\s*(\d+)"
CHART_PATH = (
    "/chart.php?from=now-1h&to=now&&itemids[0]=%s&type=0&profileIdx=web.charts.filter"
)
CHART_FILE = "graph_%s.png"

DEFAULT_BASE_URL = "http://monitor.example"
DEFAULT_DESTINATION = "uploads/"
LOOKBACK_S = HOUR
SLOT_S = 5 * MINUTE
CHART_SLOTS = LOOKBACK_S // SLOT_S


def extract_item_id() -> Column:
    """Extract the item ID from an alert's message as a string of digits, or null if there is none."""
    return null_if_empty(regexp_extract("message", ITEM_ID_PATTERN, 1))


def with_payloads(alerts: DataFrame, base_url: str, destination: str) -> DataFrame:
    """Add the chat message payload columns. The chart columns are null for alerts without an item ID."""
    item_id = col("item_id")
    payload_cols = {
        "number": col("chat_id"),
        "caption": concat(
            coalesce_empty("title"), lit("\n\n"), coalesce_empty("message")
        ),
        "filepath": when(item_id.isNotNull(), format_string(CHART_FILE, item_id)),
        "destination": lit(destination),
        "chart_url": when(
            item_id.isNotNull(),
            concat(lit(base_url), format_string(CHART_PATH, item_id)),
        ),
    }
    return alerts.withColumn("item_id", extract_item_id()).withColumns(payload_cols)


def route() -> Column:
    """Return `send` if the payload has a recipient, otherwise `hold`."""
    return when(col("number") != "", "send").otherwise("hold")


def parse_alert_items(alerts: DataFrame) -> DataFrame:
    """Parse each alert row into `alert_id`, `item_id` (bigint, or null if invalid) and `fired_at` (epoch seconds)."""
    item_id = extract_item_id().try_cast("bigint").alias("item_id")
    return alerts.select(
        "alert_id", item_id, epoch_seconds("alert_ts").alias("fired_at")
    )


def bucket_alerts_by_period(
    alert_items: DataFrame, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Explode each alert into the two `period` buckets, each `lookback_s` long, that its lookback window overlaps."""
    period = floor_to_multiple("fired_at", lookback_s)
    return alert_items.withColumn("period", explode(array(period - lookback_s, period)))


def bucket_samples_by_period(
    history: DataFrame, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Return samples as (item_id, period, clock, value), using the same buckets as `bucket_alerts_by_period`."""
    period = floor_to_multiple("clock", lookback_s).alias("period")
    return history.select(col("itemid").alias("item_id"), period, "clock", "value")


def filter_lookback_samples(
    alert_items: DataFrame, history: DataFrame, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Return the distinct samples in periods that overlap the lookback window of an alert on the same item.

    The alerts' overall time range is pushed down to the scan, so history outside it is skipped.
    """
    min_clock, max_clock = alert_items.agg(
        F.min("fired_at") - lookback_s, F.max("fired_at")
    ).first()
    samples = bucket_samples_by_period(
        between_clocks(history, min_clock, max_clock), lookback_s
    )
    return (
        matching(
            samples,
            bucket_alerts_by_period(alert_items, lookback_s),
            ["item_id", "period"],
        )
        .drop("period")
        .distinct()
    )


def join_lookback(
    alert_items: DataFrame, samples: DataFrame, how: str, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Range-join alerts to their item's (item_id, clock, ...) rows within the lookback window, bounds inclusive.

    Each sample is replicated into its own period and the next, so an alert is compared with at most two
    periods of its item's samples.
    """
    sample_period = floor_to_multiple("clock", lookback_s)
    bucketed_samples = samples.withColumn(
        "period", explode(array(sample_period, sample_period + lookback_s))
    )
    bucketed_alerts = alert_items.withColumn(
        "period", floor_to_multiple("fired_at", lookback_s)
    )
    is_in_lookback = col("clock").between(col("fired_at") - lookback_s, col("fired_at"))
    return fan_out_join(
        bucketed_alerts, bucketed_samples, ["item_id", "period"], is_in_lookback, how
    ).drop("period")


def join_preceding_samples(
    alert_items: DataFrame, history: DataFrame, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Left-join each alert to the distinct samples in its lookback window."""
    joined = join_lookback(
        alert_items,
        filter_lookback_samples(alert_items, history, lookback_s),
        "left",
        lookback_s,
    )
    return joined.select("alert_id", "item_id", "clock", "value")


def last_hour_stats_by_second(alert_items: DataFrame, history: DataFrame) -> DataFrame:
    """Return statistics for each sampled second in the hour preceding each distinct (item_id, fired_at).

    Both sides are pre-aggregated to one row per item and second, which bounds the join size during an alert
    storm on a high-volume item.
    """
    per_second_stats = (
        filter_lookback_samples(alert_items, history)
        .groupBy("item_id", "clock")
        .agg(
            count("*").alias("samples"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum(col("value").cast("double")).alias("total"),
        )
    )
    return join_lookback(
        alert_items.select("item_id", "fired_at").distinct(), per_second_stats, "inner"
    )


def last_hour_summary(alert_items: DataFrame, history: DataFrame) -> DataFrame:
    """Add the count, minimum, maximum and latest value of the distinct samples in the hour preceding each alert."""
    last_hour_stats = (
        last_hour_stats_by_second(alert_items, history)
        .groupBy("item_id", "fired_at")
        .agg(
            *_count_min_max_aggregates(),
            F.max("clock").alias("last_clock"),
            max_by("max_value", "clock").alias("last_value"),
        )
    )
    return join_lookup(
        alert_items, last_hour_stats, ["item_id", "fired_at"], "left"
    ).withColumn("samples", coalesce_zero("samples"))


def chart_series(alert_items: DataFrame, history: DataFrame) -> DataFrame:
    """Return twelve five-minute points per alert with an item ID, forward-filling `shown_value` over empty slots."""
    lookback_start = col("fired_at") - LOOKBACK_S
    slot = least(
        floor((col("clock") - lookback_start) / SLOT_S), lit(CHART_SLOTS - 1)
    ).cast("int")
    points = (
        last_hour_stats_by_second(alert_items, history)
        .groupBy("item_id", "fired_at", slot.alias("slot"))
        .agg(
            *_count_min_max_aggregates(),
            (F.sum("total") / F.sum("samples")).alias("mean_value"),
        )
    )
    slots = alert_items.where("item_id is not null").withColumn(
        "slot", explode(sequence(lit(0), lit(CHART_SLOTS - 1)))
    )
    forward_filled = last("mean_value", ignorenulls=True).over(
        Window.partitionBy("alert_id").orderBy("slot")
    )
    return join_lookup(slots, points, ["item_id", "fired_at", "slot"], "left").select(
        "alert_id",
        "slot",
        (lookback_start + col("slot") * SLOT_S).alias("slot_clock"),
        coalesce_zero("samples"),
        "min_value",
        "max_value",
        "mean_value",
        forward_filled.alias("shown_value"),
    )


def render_chart_images(series: DataFrame) -> DataFrame:
    """Render each alert's `chart_series` as a PNG and return (alert_id, image) rows."""
    points = sort_array(collect_list(struct("slot", "shown_value")))["shown_value"]
    return (
        series.groupBy("alert_id")
        .agg(points.alias("points"))
        .select("alert_id", render_chart_png("points").alias("image"))
    )


def with_delivery_status(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add each message's `status`, derived from the (alert_id, error) rows of all its delivery attempts."""
    outcomes = attempts.groupBy("alert_id").agg(
        F.max(isnull("error")).alias("was_sent")
    )
    status = (
        when(route() == "hold", "held")
        .when(col("was_sent"), "sent")
        .when(~col("was_sent"), "failed")
        .otherwise("queued")
    )
    return messages.join(outcomes, "alert_id", "left").select(
        *messages.columns, status.alias("status")
    )


def group_alert_bursts(alerts: DataFrame, gap_s: int) -> DataFrame:
    """Sessionize alerts by chat and item into bursts, starting a new burst after a gap longer than `gap_s`.

    A gap within a time slot of that length cannot end a burst, so alerts are pre-aggregated per slot.
    The window then processes one row per slot, regardless of the size of an alert storm.
    """
    group_keys = ["chat_id", "item_id", "lone_alert"]
    first_alert = col("first")
    last_alert = col("last")
    slots = (
        alerts.select(
            "alert_id",
            "alert_ts",
            "title",
            "chat_id",
            extract_item_id().alias("item_id"),
        )
        .distinct()
        .withColumn("lone_alert", when(isnull("item_id"), col("alert_id")))
        .groupBy(
            *group_keys,
            floor_to_multiple(
                epoch_micros("alert_ts"), gap_s * MICROS_PER_SECOND + 1
            ).alias("slot"),
        )
        .agg(
            F.min(struct("alert_ts", "alert_id")).alias("first"),
            F.max(struct("alert_ts", "alert_id", "title")).alias("last"),
            count("*").alias("alert_count"),
        )
    )
    slot_window = Window.partitionBy(*group_keys).orderBy("slot")
    is_new_burst = (
        seconds_between(
            lag(last_alert["alert_ts"]).over(slot_window), first_alert["alert_ts"]
        )
        > gap_s
    )
    bursts = (
        slots.withColumn("is_after_pause", is_new_burst)
        .withColumn("burst", count_if("is_after_pause").over(slot_window))
        .groupBy(*group_keys, "burst")
        .agg(
            F.min(first_alert).alias("first"),
            F.max(last_alert).alias("last"),
            F.sum("alert_count").alias("alert_count"),
        )
    )
    return bursts.select(
        first_alert["alert_id"].alias("first_alert_id"),
        "chat_id",
        "item_id",
        first_alert["alert_ts"].alias("started_at"),
        last_alert["alert_ts"].alias("ended_at"),
        "alert_count",
        last_alert["title"].alias("last_title"),
    )


def subscriber_states(
    alerts: DataFrame, labels: DataFrame, presence: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return each alert's subscriber and their state in the router's latest poll at or before the alert."""
    item_subscribers = get_latest_per_key(
        labels.withColumn("is_preferred", col("vendor") == HUAWEI),
        ["itemid"],
        "is_preferred",
    )
    enriched_alerts = checkpointed(
        alerts.select(
            "alert_id", "alert_ts", extract_item_id().try_cast("bigint").alias("itemid")
        )
        .distinct()
        .transform(join_lookup, item_subscribers, ["itemid"], "left")
        .selectExpr(
            "alert_id", "alert_ts", "vendor", "host as device", "subscriber as login"
        )
    )
    matched_alerts = enriched_alerts.where("vendor is not null")
    observations = matching(presence, matched_alerts, ROUTER_LOGIN_KEYS).selectExpr(
        *ROUTER_LOGIN_KEYS, "poll_ts as last_seen"
    )
    latest_polls = as_of_join(
        matched_alerts,
        polls.select(*ROUTER_POLL_KEYS),
        ROUTER_KEYS,
        "alert_ts",
        "poll_ts",
    )
    latest_observations = as_of_join(
        matched_alerts,
        checkpointed(observations),
        ROUTER_LOGIN_KEYS,
        "alert_ts",
        "last_seen",
    )
    state = (
        when(isnull("vendor"), "no_subscriber")
        .when(isnull("poll_ts"), "no_poll")
        .when(isnull("last_seen"), "unseen")
        .when(col("last_seen") == col("poll_ts"), "online")
        .otherwise("offline")
    )
    return (
        enriched_alerts.join(
            latest_polls.select("alert_id", "poll_ts"), "alert_id", "left"
        )
        .join(latest_observations.select("alert_id", "last_seen"), "alert_id", "left")
        .withColumn("state", state)
        .selectExpr(
            "alert_id",
            "vendor",
            "device as host",
            "login as subscriber",
            "state",
            "poll_ts",
            "last_seen",
        )
    )


def _count_min_max_aggregates() -> list[Column]:
    agg_funcs = {"samples": F.sum, "min_value": F.min, "max_value": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
