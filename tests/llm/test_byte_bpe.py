import base64
import hashlib
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from linewatch.llm import jobs
from linewatch.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, load_ranks
from linewatch.llm.merge_trees import (
    EMPTY_SLOT,
    NO_RANK,
    merge_pieces_vectorized,
    merge_piece,
)
from linewatch.llm.word_cache import ID_DTYPE, WordCache, read_vocabulary
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    random_edge_case_text,
    with_conflicting_columns,
    words,
)


def reference_encoder(name: str = jobs.RANKS_FILE):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, read_vocabulary(name).splitlines())
    }
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_DTYPE
    ).tobytes()


@pytest.mark.parametrize("name", [jobs.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(name):
    texts = [
        "",
        " ",
        "a" * 20_000,
        " " * 3_000 + "x",
        "".join(words(0, 3_000)),
        "=" * 63,
        "=" * 64,
        "=" * 65,
    ]
    texts += [random_edge_case_text(seed, seed % 60) for seed in range(600)]
    texts += [f"a{chr(code)}1 {chr(code)}!  {chr(code)}" for code in range(0x800)]
    vocabulary = load_ranks(read_vocabulary(name))
    ids = vocabulary.words.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference_encoder(name), texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_of_recent_unicode_characters_matches_tiktoken():
    unassigned = "".join(
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Cn"
    )
    texts = [
        f"a{character}'s 1{character}'ll"
        for character in regex.findall(r"[\p{L}\p{N}]", unassigned)
    ]
    ids = load_ranks(read_vocabulary(jobs.RANKS_FILE)).words.encode(
        pa.array(texts, pa.string())
    )
    assert ids.to_pylist() == list(map(reference_encoder(), texts))


def test_scalar_and_vectorized_merges_break_ties_leftmost_first():
    pair_ranks = {(0, 0): 1, (1, 0): 2}
    lookup_ranks = np.vectorize(
        lambda left, right: pair_ranks.get((left, right), NO_RANK)
    )
    expected = [1, EMPTY_SLOT, 2, EMPTY_SLOT, EMPTY_SLOT]
    assert merge_piece([0] * 5, pair_ranks) == expected
    assert (
        merge_pieces_vectorized(
            np.array([[0] * 5 + [EMPTY_SLOT] * 3] * 2), lookup_ranks
        )[:, :5].tolist()
        == [expected] * 2
    )


def test_cache_overflow_does_not_change_results():
    cache = WordCache(
        lambda uncached_words: [word.encode() for word in uncached_words], capacity=800
    )
    for seed in (*range(40), 0):
        text = " ".join(words(seed, 15))
        assert cache.encode(pa.array(["", text, ""])).to_pylist() == [
            b"",
            text.encode(),
            b"",
        ]


def test_null_empty_and_duplicate_rows_round_trip(table):
    rows = [(None, "é"), (1, None), (2, ""), (3, "twice"), (3, "twice")]
    ranks = read_vocabulary(jobs.RANKS_FILE)
    reference_encode = reference_encoder()
    encoded = encode_texts(
        with_conflicting_columns(
            table(DOCUMENT_SCHEMA, rows), "ids", "n_tokens"
        ).coalesce(1),
        ranks,
    )
    assert collect_sorted_rows(encoded) == sort_rows(
        (doc_id, len(reference_encode(text)) // 4, reference_encode(text))
        for doc_id, text in rows
    )
    assert collect_sorted_rows(decode_ids(encoded, ranks)) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert encode_texts(table(DOCUMENT_SCHEMA, []), ranks).collect() == []


def test_decode_handles_empty_input_and_raises_on_unknown_id():
    vocabulary = load_ranks(read_vocabulary(jobs.RANKS_FILE))
    assert vocabulary.decode(vocabulary.words.encode(pa.array([""]))).to_pylist() == [
        b""
    ]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([np.array([60_000], ID_DTYPE).tobytes()]))


def test_job_digests_match_tiktoken(spark, sample_source):
    reference_encode = reference_encoder()
    docs = jobs.read_table(spark, sample_source, "documents").collect()
    assert collect_sorted_rows(
        jobs.bpe_round_trip(spark, sample_source),
        "doc_id",
        "ids_sha256",
        "decoded_sha256",
    ) == sorted(
        (
            doc.doc_id,
            *(
                hashlib.sha256(data).hexdigest()
                for data in (reference_encode(doc.text), doc.text.encode())
            ),
        )
        for doc in docs
    )
