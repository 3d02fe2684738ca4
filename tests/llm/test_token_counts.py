import json

import pytest
from tokenizers import Tokenizer

from linewatch.llm import jobs, token_counts
from linewatch.llm.token_counts import count_tokens
from linewatch.llm.word_cache import read_vocabulary
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    random_edge_case_text,
    random_prose,
    with_conflicting_columns,
    words,
)


def reference_token_counts(tokenizer_json: str, rows) -> list[tuple]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return sort_rows(
        (n, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for n, text in texts
    )


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER])
def test_chunked_counts_match_whole_text_counts(table, name):
    long_word_text = (
        f"{random_prose(1, 300)} {''.join(words(2, 30))} {random_prose(3, 300)}"
    )
    texts = [
        random_prose(0, 600),
        long_word_text,
        "a" * 2_000,
        "e" + "́" * 300 + "̣ x",
        " " * 500,
        "12" * 300,
    ]
    texts += [
        "<|endoftext|>" * 40,
        "漢字漢字。" * 200,
        None,
        "",
        *(random_edge_case_text(seed, 300) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (None, texts[0]), (None, texts[0])]
    docs = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, rows), "n_tokens", "key", "start"
    ).coalesce(1)
    counts = collect_sorted_rows(
        count_tokens(docs, read_vocabulary(name), chunk_chars=97, overlap_chars=64)
    )

    assert [row[:3] for row in counts] == reference_token_counts(
        read_vocabulary(name), rows
    )
    chunk_counts = {doc_id: n_chunks for doc_id, _, _, n_chunks in counts}
    # Prose aligns at every chunk boundary, a word longer than a chunk drops only the boundaries inside it,
    # and a single-word text never aligns.
    dropped_boundaries = [
        len(range(0, len(text) - 64, 97)) - chunk_counts[n]
        for n, text in enumerate(texts[:2])
    ]
    assert (
        dropped_boundaries[0] == 0
        and 1 <= dropped_boundaries[1] <= 3
        and chunk_counts[2] == 1
    )


def test_reencodes_only_chunks_adjacent_to_misaligned_boundary(table, monkeypatch):
    def spy_encode(chunks, tokenizer, encode=token_counts._encoded):
        passes.append(collect_sorted_rows(chunks, *token_counts.CHUNK_BOUNDARY_COLUMNS))
        return encode(chunks, tokenizer)

    passes, text, tokenizer = (
        [],
        random_prose(4, 3_000)[:10_000],
        read_vocabulary(jobs.COUNTING_TOKENIZER),
    )
    # One word spans the overlap at offset 2,000; a longer one at 6,000 also spans the widened overlap.
    text = text[:1_950] + "x" * 200 + text[2_150:5_950] + "y" * 700 + text[6_650:]
    monkeypatch.setattr(token_counts, "_encoded", spy_encode)
    counts_df = count_tokens(
        table(DOCUMENT_SCHEMA, [(1, text)]),
        tokenizer,
        chunk_chars=1_000,
        overlap_chars=64,
    )

    assert collect_sorted_rows(counts_df) == [
        (*row, 9) for row in reference_token_counts(tokenizer, [(1, text)])
    ]
    _, first, second, third = passes
    assert len(first) == 10 and third == [(5_000, 7_000, 64, 64)]
    assert second == [
        (n, n + 1_000, *((64, 512) if n % 2_000 else (512, 64)))
        for n in (1_000, 2_000, 5_000, 6_000)
    ]


def test_empty_input_returns_no_rows(table):
    assert (
        count_tokens(
            table(DOCUMENT_SCHEMA, []), read_vocabulary(jobs.COUNTING_TOKENIZER)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "step",
    [{"normalizer": {"type": "Prepend", "prepend": "_"}}, {"pre_tokenizer": None}],
)
def test_rejects_tokenizer_without_stable_boundaries(table, step):
    tokenizer = json.dumps(json.loads(read_vocabulary(jobs.COUNTING_TOKENIZER)) | step)
    with pytest.raises(ValueError, match="spliced"):
        count_tokens(table(DOCUMENT_SCHEMA, []), tokenizer)


def test_job_matches_reference_tokenizer(spark, sample_source):
    docs = (
        jobs.read_table(spark, sample_source, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = reference_token_counts(read_vocabulary(jobs.COUNTING_TOKENIZER), docs)
    assert collect_sorted_rows(
        jobs.token_counts(spark, sample_source).drop("n_chunks")
    ) == [(*r, r[2] > 2048) for r in expected]
