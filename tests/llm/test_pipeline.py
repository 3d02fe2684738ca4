"""Tests for the corpus pipeline. The documents, corrupted texts and card number are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linewatch.llm import jobs
from linewatch.llm.word_cache import read_vocabulary
from linewatch.scratch import written
from tests.compare import collect_sorted_rows
from tests.llm.corpus import random_prose, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "All rights of the text remain with the author"
CARD = "4111111111111111"
TEXTS = {
    n: random_prose(n, 80) if n % 2 else random_prose(n, 80).upper().replace(" ", "?? ")
    for n in range(60)
} | {
    100: f"{random_prose(100, 80)}\n{FOOTER}",
    101: f"{random_prose(101, 80)}\n{FOOTER}.",
    102: random_prose(1, 80),
    103: random_prose(3, 80).replace(" the ", "\nthe "),
    104: f"{random_prose(104, 3_000)} {CARD}",
    105: f"{random_prose(5, 80)}\n{random_prose(106, 6)}",
    None: random_prose(105, 80),
}


def write_source(table, source: str, rows: list[tuple]) -> str:
    docs_df = table(
        SCHEMA, [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    )
    with_conflicting_columns(docs_df, "score", "n_lines", "kept", "given").coalesce(
        2
    ).write.parquet(f"{source}/documents.parquet")
    labels = [(n, n % 2) for n in range(60) if n in dict(rows)]
    table("doc_id bigint, quality int", labels).write.parquet(
        f"{source}/labels.parquet"
    )
    return source


@pytest.fixture
def outputs(monkeypatch) -> list:
    """Capture the output DataFrame of each pipeline stage."""
    stage_dfs = []

    def write_and_capture(df):
        stage_dfs.append(written(df))
        return stage_dfs[-1]

    monkeypatch.setattr(corpus_pipeline, "written", write_and_capture)
    return stage_dfs


def test_pipeline_applies_every_stage(spark, table, source, outputs):
    corpus_pipeline.run(
        spark,
        write_source(
            table, source, [*TEXTS.items(), (1, TEXTS[1]), (998, ""), (999, None)]
        ),
    )
    *document_dfs, pieces_df = outputs
    assert all(
        df.dtypes == jobs.read_table(spark, source, "documents").dtypes
        for df in document_dfs
    )
    quality_filtered, line_deduped, near_deduped, pseudonymised = (
        {r.doc_id: r for r in df.collect()} for df in document_dfs
    )

    assert quality_filtered.keys() == TEXTS.keys() - set(range(0, 60, 2))
    assert quality_filtered.keys() - line_deduped.keys() == {102, 105}
    assert (
        line_deduped[100].text,
        line_deduped[101].text,
        line_deduped[101].n_chars,
    ) == (TEXTS[100], random_prose(101, 80), len(random_prose(101, 80)))
    assert line_deduped.keys() - near_deduped.keys() == {103}
    assert [
        doc_id
        for doc_id in near_deduped
        if pseudonymised[doc_id] != near_deduped[doc_id]
    ] == [104]
    assert CARD not in pseudonymised[104].text and pseudonymised[1].score == "own"

    token_bytes = b"".join(
        row.ids for row in pieces_df.where("doc_id = 104").orderBy("piece").collect()
    )
    tokenizer = Tokenizer.from_str(read_vocabulary(jobs.PACKING_TOKENIZER))
    assert (
        tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        == pseudonymised[104].text
    )
    assert {row.doc_id for row in pieces_df.collect()} == pseudonymised.keys()
    assert [stage_df.where("doc_id = 1").count() for stage_df in outputs] == [
        2,
        2,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("line_dedup", [None, 1, 2, 3, 3, 5]),
        ("near_dedup", [None, 1, 2, 3, 5]),
        ("pii", [None, 1, 2, 3, 3, 4, 5]),
        ("packing", [None, 1, 2, 3, 3, 4, 5, 5]),
    ],
)
def test_downstream_stage_handles_edge_cases_in_isolation(
    spark, table, source, name, ids
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, TEXTS[1]),
        (3, TEXTS[1]),
        (4, TEXTS[1]),
        (5, " the" * 4_000),
    ]
    docs_df = jobs.read_table(spark, write_source(table, source, rows), "documents")
    assert collect_sorted_rows(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, source), "doc_id"
    ) == [(doc_id,) for doc_id in ids]


def test_empty_input_returns_no_sequences(spark, table, source):
    assert corpus_pipeline.run(spark, write_source(table, source, [])).collect() == []
