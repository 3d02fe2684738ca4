import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linewatch.llm import jobs
from linewatch.llm.packing import (
    BestFitBins,
    assemble_sequences,
    tokenize_into_pieces,
    load_byte_level,
    pack_pieces,
)
from linewatch.llm.word_cache import ID_DTYPE, read_vocabulary
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    random_edge_case_text,
    with_conflicting_columns,
)


def reference_token_ids(texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_vocabulary(jobs.PACKING_TOKENIZER))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids([text or "" for _, text in rows])
    ):
        for piece_index, end in enumerate(
            reversed(range(len(token_ids) + 1, 0, -capacity))
        ):
            start = max(0, end - capacity)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array([*token_ids, 0][start:end], ID_DTYPE).tobytes(),
                )
            )
    return sort_rows(pieces)


def count_gapless_sequences(packed_rows, capacity: int) -> int:
    placements = sorted(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    for _, rows in groupby(placements, key=lambda placement: placement[0]):
        _, offsets, lengths = zip(*rows)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len({sequence_id for sequence_id, _, _ in placements})


def test_fast_encoder_matches_reference_tokenizer():
    texts = [random_edge_case_text(seed, seed % 60) for seed in range(600)]
    texts += [f"a{chr(code)}1 {chr(code)}!  {chr(code)}" for code in range(0x600)]
    encoded = load_byte_level(read_vocabulary(jobs.PACKING_TOKENIZER)).encode(
        pa.array(texts)
    )
    assert [
        np.frombuffer(token_ids, ID_DTYPE).tolist() for token_ids in encoded.to_pylist()
    ] == reference_token_ids(texts)


def test_best_fit_picks_tightest_bin_and_closes_fullest_first():
    bins = BestFitBins(capacity=10, open_bins=2)
    assert [bins.place(length) for length in (6, 8, 1, 7, 1, 4)] == [
        (0, 0),
        (1, 0),
        (1, 8),
        (2, 0),
        (2, 7),
        (0, 6),
    ]
    with pytest.raises(ValueError):
        bins.place(11)


def test_bitset_placement_matches_list_based_reference():
    bins, free_spaces = BestFitBins(capacity=100, open_bins=5), []
    for length in random.Random(0).choices(range(1, 101), k=3_000):
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=100
        )
        assert bins.place(length)[1] == 100 - best_fit_space
        if best_fit_space < 100:
            free_spaces.remove(best_fit_space)
        if best_fit_space > length:
            free_spaces = [*sorted(free_spaces)[-4:], best_fit_space - length]


def test_edge_cases_pack_losslessly_across_streams_regardless_of_partitioning(table):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 20_000),
    ]
    rows += [(10 + count, " a" * count) for count in range(40)]
    docs_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, rows), "piece", "length"
    ).coalesce(1)
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(
            docs_df, read_vocabulary(jobs.PACKING_TOKENIZER), capacity=16
        ),
        "offset",
    )
    packed_df = pack_pieces(pieces_df, len(rows), capacity=16, open_bins=4).cache()

    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == expected_pieces(rows, 16)
    assert collect_sorted_rows(
        packed_df.selectExpr("sequence_id >> 32", "_work0").distinct()
    ) == [(n, "own") for n in range(3)]
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(3), len(rows), capacity=16, open_bins=4)
    ) == collect_sorted_rows(packed_df)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert count_gapless_sequences(packed_df.collect(), 16) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_empty_input_returns_no_rows(table):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                table(DOCUMENT_SCHEMA, []), read_vocabulary(jobs.PACKING_TOKENIZER)
            ),
            0,
        ).collect()
        == []
    )


def test_job_sequence_count_is_within_one_percent_of_lower_bound(spark, sample_source):
    docs = (
        jobs.read_table(spark, sample_source, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = jobs.packed_pieces(spark, sample_source).collect()
    assert sorted(row[:5] for row in packed_rows) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected_pieces(docs, 2048)
    ]
    assert (
        count_gapless_sequences(packed_rows, 2048)
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )
