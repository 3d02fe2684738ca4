"""Format-preserving pseudonymisation of PII, implemented with built-in Spark functions."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from linewatch.llm.expressions import let, expand_struct
from linewatch.llm.feistel import permute
from linewatch.llm.pii_formats import (
    EMAIL_PATTERN,
    EMAIL_FORMAT,
    NUMBER_FORMATS,
    NUMBER_WINDOW_CHARS,
    NUMBER_START,
    PiiFormat,
)
from linewatch.llm.pii_kinds import PiiKind, substitute_alphanumerics

# Upper bound on the number of digit groups in any format. Each group could start another candidate.
MAX_STARTS_IN_VALUE = 9


def pseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = NUMBER_FORMATS
) -> DataFrame:
    """Replace PII in `text` with pseudonyms, and add `n_pseudonyms` and the sorted `pii_kinds`.

    Detects e-mail addresses in any script and the numeric `formats`: IBANs, payment cards, phone numbers, US social
    security numbers, IPv4 addresses and dates from 1900 to 2099. Every position where a value could start is a
    candidate, even inside another candidate. Candidates are validated (check digits, numbering plans, ranges or the
    calendar) before overlaps are resolved in favour of the leftmost, so an invalid match never hides a valid one.
    A phone number consumes trailing bare digits only for countries with variable-length numbers.

    Each pseudonym is itself valid and preserves length, separators and letter case. For a given `secret`, equal values
    map to the same pseudonym in every document regardless of punctuation, and distinct values never collide. No
    shuffle or lookup is needed. A key derived from `secret` appears in the query plan, so treat event logs as secret.

    Null and empty texts are returned unchanged, with no pseudonyms. Runtime is linear in text length. Rows are
    processed independently, so duplicates and null ids are preserved. Empty input returns an empty DataFrame.
    Existing output columns are overwritten; all others are preserved.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret.")
    key = hashlib.sha256(secret.encode()).hexdigest()
    text = col("text")
    number_pattern = "|".join(fmt.pattern for fmt in formats)
    formats = (EMAIL_FORMAT, *formats)
    known_kinds = list(dict.fromkeys(fmt.kind for fmt in formats))
    # A match consumes a whole e-mail address, but only the first character of a number. Group 1 is the lookahead window.
    start_pattern = rf"(?=({EMAIL_PATTERN}|{NUMBER_START}(?={number_pattern}).{{1,{NUMBER_WINDOW_CHARS}}}))(?:{EMAIL_PATTERN}|.)"

    def rewrite_text(prefix: Column, candidates: Column, spans: Column) -> Column:
        def rewrite_segment(span: Column, index: Column) -> Column:
            match = candidates[index]["found"]
            original = array_join(F.slice(candidates, index + 1, span)["text"], "")
            pseudonym = let(
                match, lambda bound: _generate_pseudonym(bound, known_kinds, key)
            )
            suffix = substr(original, F.length(match["value"]) + 1)
            return when(
                (span > 0) & match.isNotNull(), concat(pseudonym, suffix)
            ).otherwise(original)

        kinds = array_compact(
            zip_with(
                spans,
                candidates,
                lambda span, candidate: when(span > 0, candidate["found"]["kind"]),
            )
        )
        return _result_struct(
            concat_ws("", prefix, transform(spans, rewrite_segment)), kinds
        )

    def match_and_rewrite(windows: Column, gaps: Column) -> Column:
        matches = regexp_extract_all(text, lit(start_pattern), 0)
        segments = transform(
            matches, lambda match, index: concat(match, gaps[index + 1])
        )
        raw_candidates = zip_with(
            windows,
            segments,
            lambda window, segment: _match_candidate(window, segment, formats),
        )
        candidates = let(raw_candidates, _with_span_lengths)
        return let(
            candidates,
            lambda bound: let(
                _select_non_overlapping_spans(bound),
                lambda spans: rewrite_text(gaps[0], bound, spans),
            ),
        )

    def build_result(windows: Column) -> Column:
        rewritten = let(
            split(text, start_pattern), lambda gaps: match_and_rewrite(windows, gaps)
        )
        return when(size(windows) > 0, rewritten).otherwise(
            _result_struct(text, array().cast("array<string>"))
        )

    # Every format contains a digit or an at sign, and prefiltering on those is far cheaper than the full pattern.
    return expand_struct(
        docs,
        let(
            when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(start_pattern), 1)),
            build_result,
        ),
    )


def _result_struct(text: Column, kinds: Column) -> Column:
    distinct_kinds = sort_array(array_distinct(kinds))
    return struct(
        text.alias("text"),
        size(kinds).cast("long").alias("n_pseudonyms"),
        distinct_kinds.alias("pii_kinds"),
    )


def _match_candidate(
    window: Column, text: Column, formats: Sequence[PiiFormat]
) -> Column:
    """Return a struct of `text` (the segment up to the next candidate) and `found` (the first valid match, or null)."""

    def try_format(fmt: PiiFormat) -> Column:
        def validate(value: Column) -> Column:
            metadata = lit(fmt.kind.name).alias("kind"), lit(fmt.tentative).alias(
                "tentative"
            )
            return when(
                (value != "") & fmt.kind.is_valid(value),
                struct(value.alias("value"), *metadata),
            )

        return let(regexp_extract(window, rf"\A{fmt.pattern}", 0), validate)

    return struct(
        text.alias("text"), coalesce(*map(try_format, formats)).alias("found")
    )


def _with_span_lengths(candidates: Column) -> Column:
    """Add each candidate's span length as `reach`: the number of candidates that start within its value.

    A tentative match is discarded if a non-tentative match starts inside it.
    """

    def add_span_length(candidate: Column, index: Column) -> Column:
        def starts_inside(offset: Column) -> Column:
            preceding_text = array_join(
                F.slice(candidates, index + 1, offset)["text"], ""
            )
            return F.length(candidate["found"]["value"]) > F.length(preceding_text)

        def resolve_tentative(n_overlaps: Column) -> Column:
            has_conflict = exists(
                F.slice(candidates, index + 2, n_overlaps),
                lambda other: ~other["found"]["tentative"],
            )
            is_retained = ~(candidate["found"]["tentative"] & has_conflict).eqNullSafe(
                True
            )
            span_length = when(is_retained, n_overlaps + 1).otherwise(1)
            return struct(
                candidate["text"].alias("text"),
                when(is_retained, candidate["found"]).alias("found"),
                span_length.alias("reach"),
            )

        return let(
            size(F.filter(lit(list(range(1, MAX_STARTS_IN_VALUE))), starts_inside)),
            resolve_tentative,
        )

    return transform(candidates, add_span_length)


def _select_non_overlapping_spans(candidates: Column) -> Column:
    """Return each candidate's span length, or 0 if it starts within an earlier selected span.

    Span lengths are encoded as a digit string so that a single regex can select spans greedily from left to right.
    """
    encoded_spans = array_join(candidates["reach"].cast("array<string>"), "")
    span_pattern = lit(
        "|".join(
            f"{length}.{{{length - 1}}}" for length in range(1, MAX_STARTS_IN_VALUE + 1)
        )
    )
    selected_spans = transform(
        regexp_extract_all(encoded_spans, span_pattern, 0),
        lambda span: regexp_replace(span, r"\B.", "0"),
    )
    return split(array_join(selected_spans, ""), "").cast("array<int>")


def _generate_pseudonym(match: Column, kinds: Sequence[PiiKind], key: str) -> Column:
    value = match["value"]

    def dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
        return coalesce(
            *(when(match["kind"] == kind.name, build_expr(kind)) for kind in kinds)
        )

    kind_key = concat(lit(f"{key}|"), match["kind"])
    symbols = let(
        dispatch_by_kind(lambda kind: kind.parts(value)),
        lambda parts: permute(parts["symbols"], parts["radices"], kind_key),
    )
    characters = let(
        symbols,
        lambda permuted: dispatch_by_kind(lambda kind: kind.spelled(value, permuted)),
    )
    return let(
        characters, lambda replacements: substitute_alphanumerics(value, replacements)
    )
