"""Parse the PPPoE services of MikroTik routers and count the sessions per service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    col,
    concat,
    concat_ws,
    contains,
    count,
    explode,
    expr,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    transform,
    translate,
    when,
)

from linewatch.functions.columns import optimizer_barrier, coalesce_zero
from linewatch.functions.text import before, field, token_at
from linewatch.network import POLL_KEYS
from linewatch.operators.captures import with_as_of_poll
from linewatch.operators.ordered import with_ordinal

# Matches the flag of a disabled or invalid server as a standalone token anywhere in the line.
INACTIVE_FLAG_PATTERN = r"(?<!\w)[XI|](?!\w)"
MAX_NGRAM_WORDS = 4


def parse_pppoe_services(lines: DataFrame) -> DataFrame:
    """Return (device, poll_ts, line_no, service, interface) for the enabled servers in a server listing.

    Spaces, quotes and non-printable characters are stripped from names because item keys can't contain them.
    """
    line = col("line")
    settings = concat_ws(" ", field(line, "=", 2), field(line, "=", 3))
    printable = regexp_replace(
        replace(settings, lit(" interface "), lit(";")), "[^ -~]", ""
    )
    return (
        lines.where(line.contains("service-name") & ~line.rlike(INACTIVE_FLAG_PATTERN))
        .withColumn(
            "entry", optimizer_barrier(translate(before(printable, " max"), ' "', ""))
        )
        .where("entry != ''")
        .select(
            *POLL_KEYS,
            "line_no",
            field("entry", ";", 1).alias("service"),
            field("entry", ";", 2).alias("interface")
        )
        .distinct()
    )


def numbered_services(services: DataFrame) -> DataFrame:
    """Number each poll's services, then drop those without an interface, which leaves gaps in the ordinals."""
    return (
        with_ordinal(services, POLL_KEYS)
        .where("interface != ''")
        .select(*POLL_KEYS, "ordinal", "service", "interface")
    )


def services_as_of_polls(
    polls: DataFrame, services: DataFrame, listing_polls: DataFrame
) -> DataFrame:
    """Return (device, poll_ts, service) for each poll, using the device's latest server listing as of that poll."""
    valid_services = services.where("service != '' and interface != ''").selectExpr(
        "device", "poll_ts as listing_ts", "service"
    )
    polls_with_listing = with_as_of_poll(polls, listing_polls, "listing_ts")
    return (
        valid_services.distinct()
        .join(polls_with_listing, ["device", "listing_ts"])
        .select(*POLL_KEYS, "service")
    )


def count_service_sessions(lines: DataFrame, services: DataFrame) -> DataFrame:
    """Count the session lines per poll and service whose label matches the service as a whole word, and exactly.

    A label can only match if it contains the service's leading words as an n-gram. Using that n-gram as
    the join key limits the full match condition to a few candidate labels per service.
    """
    label_ngrams = (
        lines.select(
            *POLL_KEYS,
            "line_no",
            replace(token_at("line", 5), lit("service=")).alias("label")
        )
        .distinct()
        .groupBy(*POLL_KEYS, "label")
        .agg(count("*").alias("lines"))
        .withColumn("words", _words("label"))
        .select(
            *POLL_KEYS,
            "label",
            "lines",
            explode(_word_ngrams(col("words"))).alias("phrase")
        )
    )
    escaped_service = regexp_replace("service", r"\W", r"\\$0")
    is_whole_word = rlike(
        "label", concat(lit(r"(?<!\w)"), escaped_service, lit(r"(?!\w)"))
    )
    counts = (
        services.withColumn(
            "phrase", array_join(F.slice(_words("service"), 1, MAX_NGRAM_WORDS), " ")
        )
        .join(label_ngrams, [*POLL_KEYS, "phrase"])
        .where(expr("label = service") | (contains("label", "service") & is_whole_word))
        .groupBy(*POLL_KEYS, "service")
        .agg(
            F.sum("lines").alias("sessions"),
            F.sum(when(col("label") == col("service"), col("lines"))).alias(
                "exact_sessions"
            ),
        )
    )
    services_with_counts = services.join(counts, [*POLL_KEYS, "service"], "left")
    return services_with_counts.select(
        *POLL_KEYS,
        "service",
        coalesce_zero("sessions"),
        coalesce_zero("exact_sessions")
    )


def _words(text: str) -> Column:
    return regexp_extract_all(text, lit(r"\w+"), 0)


def _word_ngrams(words: Column) -> Column:
    """Return the distinct n-grams of up to `MAX_NGRAM_WORDS` words, including the empty string."""

    def ngrams_at(_word: Column, index: Column) -> Column:
        return array(
            *(
                array_join(F.slice(words, index + 1, size), " ")
                for size in range(1, MAX_NGRAM_WORDS + 1)
            )
        )

    return array_union(flatten(transform(words, ngrams_at)), array(lit("")))
