import re
from collections import Counter

from linewatch.llm import jobs
from linewatch.llm.quality_rules import (
    DEFAULT_RULES,
    STOP_WORDS,
    QualityRule,
    apply_rules,
)
from linewatch.llm.statements import QUALITY_COUNTS_SQL
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    random_edge_case_text,
    get_executed_plan,
    random_prose,
    with_conflicting_columns,
    words,
)


def counts(spark, source: str):
    return jobs.quality_rules(spark, source).drop("kept", "failed_rules")


def reference_quality_check(text: str) -> tuple:
    tokens = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    stop_words = {*STOP_WORDS, *map(str.capitalize, STOP_WORDS)}
    metrics = {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_stop_words": sum(word in stop_words for word in tokens),
        "n_exclamations": text.count("!"),
        "n_lines": len(lines),
        "n_bullet_lines": sum(
            bool(re.match(r"\s*[-*•‣◦▪]\s", line, re.ASCII)) for line in lines
        ),
        "n_ellipsis_lines": sum(
            line.rstrip(" \t\r").endswith(("...", "…")) for line in lines
        ),
    }
    failed_rules = [
        r.name
        for r in DEFAULT_RULES
        if metrics[r.per] and not r.low <= metrics[r.count] / metrics[r.per] <= r.high
    ]
    base_failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        *list(metrics.values())[:5],
        base_failed,
        not (base_failed or failed_rules),
        failed_rules,
    )


def test_job_matches_python_reference(spark, sample_source):
    docs = collect_sorted_rows(
        jobs.read_table(spark, sample_source, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(jobs.quality_rules(spark, sample_source)) == [
        (doc_id, *reference_quality_check(text)) for doc_id, text in docs
    ]


def test_counts_match_reference_sql(spark, sample_source):
    assert (
        assert_matches_sql(
            counts(spark, sample_source), QUALITY_COUNTS_SQL, sample_source
        )
        > 0
    )


def test_counts_match_reference_sql_for_edge_cases_and_long_texts(spark, table, source):
    texts = [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        "a\n\na\na \n",
        "a b " * 30_000,
        random_prose(0, 30_000),
    ]
    texts += [random_edge_case_text(seed, 200) for seed in range(20)]
    table(DOCUMENT_SCHEMA, enumerate(texts)).write.parquet(
        f"{source}/documents.parquet"
    )
    assert assert_matches_sql(counts(spark, source), QUALITY_COUNTS_SQL, source) == len(
        texts
    )


def test_base_check_word_count_and_repetition_thresholds_are_inclusive(table):
    repeated_text = " ".join(words(1, 15) * 2)
    texts = [
        random_prose(0, 49),
        random_prose(0, 50),
        f"{repeated_text} {random_prose(2, 30)}",
        f"{repeated_text} {random_prose(2, 29)}",
    ]
    actual = collect_sorted_rows(
        apply_rules(table(DOCUMENT_SCHEMA, enumerate(texts))),
        "doc_id",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert actual == [
        (0, 0, True, False),
        (1, 0, False, True),
        (2, 30, False, True),
        (3, 30, True, False),
    ]


def test_each_rule_flags_only_its_target_text(table):
    lines = [random_prose(seed, 12) for seed in range(6)]
    texts_by_rule = {
        "word_length": f"{random_prose(0, 60)} {'x' * 600}",
        "symbols": f"{random_prose(0, 60)} #$%&|<>",
        "exclamations": random_prose(0, 60) + "!" * 19,
        "stop_words": " ".join(words(0, 60)),
        "duplicate_lines": "\n".join(lines + ["Menu"] * 5),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}… \r" for line in lines),
        "line_length": random_prose(0, 60)
        .replace(" the ", " the\n")
        .replace(" of ", " of\n")
        + "\n".join(words(9, 30)),
    }
    result_df = apply_rules(table("name string, text string", texts_by_rule.items()))
    assert collect_sorted_rows(result_df, "name", "failed_rules", "kept") == [
        (name, [name], False) for name in sorted(texts_by_rule)
    ]


def test_custom_rules_handle_duplicate_rows_and_preserve_extra_columns(table):
    docs_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, [(None, random_prose(0, 60))] * 2 + [(1, None)]),
        "kept",
        "n_words",
    )
    result_df = apply_rules(docs_df, [QualityRule("short", "n_words", high=59)])
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "failed_rules", "kept", "_work0", "`odd.name`"
    ) == [
        *[(None, 60, ["short"], False, "own", "own")] * 2,
        (1, 0, [], False, "own", "own"),
    ]
    assert apply_rules(table(DOCUMENT_SCHEMA, []), []).collect() == []


def test_plan_has_no_shuffle_or_python_udf(spark, sample_source):
    assert not re.search(
        "Exchange|Generate|Python|Arrow",
        get_executed_plan(jobs.quality_rules(spark, sample_source)),
    )
