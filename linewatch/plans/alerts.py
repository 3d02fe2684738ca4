"""Jobs that convert alerts into chat messages and enrich them with context."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linewatch.operators import alerts, gateway
from linewatch.operators.alerts import DEFAULT_BASE_URL, DEFAULT_DESTINATION, LOOKBACK_S
from linewatch.operators.sessions import session_polls
from linewatch.plans import inputs
from linewatch.scratch import checkpointed, resolve_output_folder
from linewatch.sources.chat import Sender, send_messages, http_sender
from linewatch.sources.database import Database, Table, ensure_tables, publish_table
from linewatch.sources.telemetry import Telemetry

PAYLOAD_SCHEMA = (
    "alert_id bigint, item_id string, number string, caption string, filepath string, destination string, "
    "chart_url string"
)
PAYLOADS = Table("alert_payloads", PAYLOAD_SCHEMA)
CHART_MESSAGES = Table(
    "chart_messages",
    "alert_id bigint, number string, caption string, filepath string, destination string, image binary",
)
ATTEMPTS = Table("delivery_attempts", "alert_id bigint, error string")


def alert_payloads(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    base_url: str = DEFAULT_BASE_URL,
    destination: str = DEFAULT_DESTINATION,
) -> DataFrame:
    """Publish each alert's chat message payload, with its chart's file name and URL, for a downstream sender."""
    payloads = alerts.with_payloads(
        Telemetry(spark, source).alerts.distinct(), base_url, destination
    )
    return publish_table(payloads, resolve_output_folder(spark, target), PAYLOADS)


def alert_context(
    spark: SparkSession, source: str, lookback_s: int = LOOKBACK_S
) -> DataFrame:
    """Join each alert to its item's samples in the lookback window, which defaults to one hour."""
    tables = Telemetry(spark, source)
    return alerts.join_preceding_samples(
        _parse_and_cache_alerts(tables.alerts), tables.dated_history, lookback_s
    )


def alert_chart_series(spark: SparkSession, source: str) -> DataFrame:
    """Return the twelve five-minute data points of each alert's one-hour chart."""
    tables = Telemetry(spark, source)
    return alerts.chart_series(
        _parse_and_cache_alerts(tables.alerts), tables.dated_history
    )


def alert_chart_delivery(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    gateway_url: str | None = None,
    destination: str = DEFAULT_DESTINATION,
    connections: int = 8,
) -> DataFrame:
    """Render the hour before each new alert as a PNG chart and queue it with its caption for chat delivery.

    Messages are sent only if `gateway_url` is set. Returns all messages with their `status`: `held`
    (no recipient), `queued`, `sent`, or `failed` (retried on the next run).
    """
    tables = Telemetry(spark, source)
    database = ensure_tables(
        spark, resolve_output_folder(spark, target), [CHART_MESSAGES, ATTEMPTS]
    )
    new_alerts = tables.alerts.distinct().join(
        database.read(CHART_MESSAGES), "alert_id", "left_anti"
    )
    images = alerts.render_chart_images(
        alerts.chart_series(_parse_and_cache_alerts(new_alerts), tables.dated_history)
    )
    with database.change() as transaction:
        transaction.append(
            CHART_MESSAGES,
            alerts.with_payloads(new_alerts, "", destination).join(
                images, "alert_id", "left"
            ),
        )
    if gateway_url:
        send_queued(database, http_sender(gateway_url), connections)
    return _with_status(database)


def alert_bursts(spark: SparkSession, source: str, gap_s: int = 900) -> DataFrame:
    """Group repeated alerts for the same item and chat into bursts, so that each burst can be sent as one message."""
    return alerts.group_alert_bursts(Telemetry(spark, source).alerts, gap_s)


def alert_subscriber_state(spark: SparkSession, source: str) -> DataFrame:
    """Return each alert's subscriber and whether they were online when it fired."""
    tables = Telemetry(spark, source)
    labels = inputs.load_item_labels(tables)
    polls = session_polls(tables.captures)
    return alerts.subscriber_states(
        tables.alerts, labels, inputs.load_presence(tables), polls
    )


def gateway_outages(
    spark: SparkSession, source: str, min_alerts: int = 3, min_span_s: int = 600
) -> DataFrame:
    """Detect chat gateway outages and count the delayed and undelivered alerts per chat.

    Only status 200 counts as a success. An outage is an interval between two successes, or before the first or after
    the last, in which at least `min_alerts` alerts fail over at least `min_span_s` seconds. A failure with the same
    timestamp as a success belongs to no outage.
    """
    tables = Telemetry(spark, source)
    failures = gateway.outage_failures(tables.replies, min_alerts, min_span_s)
    return gateway.summarize_failures_by_chat(failures, tables.replies, tables.alerts)


def send_queued(database: Database, sender: Sender, connections: int) -> None:
    """Make one delivery attempt for every queued or failed chart message and record the results."""
    pending_messages = _with_status(database).where(
        col("status").isin("queued", "failed")
    )
    with database.change() as transaction:
        transaction.append(
            ATTEMPTS, send_messages(pending_messages, sender, connections)
        )


def _with_status(database: Database) -> DataFrame:
    return alerts.with_delivery_status(
        database.read(CHART_MESSAGES), database.read(ATTEMPTS)
    )


def _parse_and_cache_alerts(raw_alerts: DataFrame) -> DataFrame:
    """Parse, deduplicate and checkpoint alerts, as they are read twice: to filter the samples and to join them."""
    return checkpointed(alerts.parse_alert_items(raw_alerts).distinct())
