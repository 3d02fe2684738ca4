"""Rule-based text quality checks, compiled from a table of thresholds into a single native Spark expression."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from linewatch.llm.expressions import WORD, let, expand_struct

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it was for on are as with be by at this from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    de la que el en y a los del se las por un para con no una su al es
""".split()


@dataclass(frozen=True)
class QualityRule:
    """Require `count / per` (or `count` if `per` is None) to be between `low` and `high`, inclusive.

    `count` and `per` are the names of counts computed by `apply_rules`.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0
    high: float = float("inf")

    def is_broken(self, counts: Column) -> Column:
        ratio = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return ~ratio.between(self.low, self.high)


DEFAULT_RULES = (
    QualityRule("word_length", "word_chars", "n_words", low=2.5, high=12),
    QualityRule("symbols", "n_symbols", "n_words", high=0.1),
    QualityRule("exclamations", "n_exclamations", "n_words", high=0.3),
    QualityRule("stop_words", "n_stop_words", "n_words", low=0.05, high=0.8),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", high=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
    QualityRule("line_length", "n_words", "n_lines", low=3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts over the full `text`, plus `base_failed`, `failed_rules` and `kept`. Requires no shuffle.

    Words are delimited by ASCII whitespace, and lines without a word are ignored. The counts are:

    - `n_words`, `word_chars` (total code points in words) and `n_stop_words`,
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence,
    - `n_symbols` (any of `#*$%&|<>`) and `n_exclamations`,
    - `n_lines`, `n_dup_lines` (duplicates of an earlier line), `n_bullet_lines` and `n_ellipsis_lines`.

    `base_failed` is true if the text has fewer than 50 words or more than half of them are repeated. `kept` is true
    if it passes that check and every rule. A rule passes if its denominator is zero.

    A null text is treated as empty and fails. Rows are evaluated independently, so duplicates and null ids are
    preserved. Empty input returns an empty DataFrame. Runtime is O(n log n) for a text of n words. Existing output
    columns are overwritten; all others are preserved.
    """
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = let(
        words,
        lambda words: let(
            lines, lambda lines: _compute_text_counts(text, words, lines, stop_words)
        ),
    )
    return expand_struct(
        docs, let(counts, lambda counts: _with_rule_results(counts, rules))
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_exclamations": regexp_count(text, lit("!")),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦▪]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_in_ellipsis(line: Column) -> Column:
    return let(
        rtrim(line, lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the distinct word positions covered by repeated n-grams, sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, WINDOW_WORDS)).alias("words"),
            start.alias("start"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def get_word_positions(index: Column) -> Column:
            starts = (ngrams[index - 1]["start"], ngrams[index]["start"])
            return array(
                *(start + offset for start in starts for offset in range(WINDOW_WORDS))
            )

        indices = sequence(lit(1), size(ngrams) - 1)
        duplicate_indices = F.filter(
            indices, lambda index: ngrams[index]["words"] == ngrams[index - 1]["words"]
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return let(
        sort_array(
            transform(sequence(lit(1), size(words) - WINDOW_WORDS + 1), build_ngram)
        ),
        count_covered_words,
    )


def _with_rule_results(counts: Column, rules: Sequence[QualityRule]) -> Column:
    n_words = counts["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    violations = array(*(when(rule.is_broken(counts), rule.name) for rule in rules))
    failed_rules = array_compact(violations.cast("array<string>"))
    result = counts.withField("base_failed", base_failed).withField(
        "kept", ~base_failed & (size(failed_rules) == 0)
    )
    return result.withField("failed_rules", failed_rules)
