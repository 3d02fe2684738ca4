"""Score toxicity by matching clauses against a weighted finite-state grammar."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from linewatch.llm.abuse_lexicon import (
    ENGLISH_LEXICON,
    Lexicon,
    lookup_tokens,
    tokenise,
)
from linewatch.llm.batches import lengths_to_offsets, distribute_library, slice_batches
from linewatch.llm.clause_grammar import (
    END_SYMBOLS,
    TRIGGER_SYMBOLS,
    Symbol,
    abuse_grammar,
)
from linewatch.llm.expressions import sanitized_text, expand_struct

SCORE_DIGITS = 9
TOXICITY_SCHEMA = (
    "score double, n_clauses long, n_insults long, n_threats long, worst_clause string"
)


def score_toxicity(docs_df: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, counts of matched clauses, insults and threats, and the `worst_clause`.

    The lexicon maps the full `text` to symbols, and the grammar assigns each clause a weight: insults weigh more when
    they target someone, violence counts only when it does, reported speech is down-weighted and negated abuse is
    ignored. A clause of weight w is toxic with probability 1 - exp(-w), and `score` is the probability that at least
    one clause is toxic, so surrounding harmless text doesn't dilute it. `worst_clause` holds the lowercase tokens of
    the highest-weighted clause, with ties going to the first.

    A null or empty text scores 0 and has a null `worst_clause`. Time is linear in the text length. Rows are scored
    independently without a shuffle, so duplicate rows and null ids are preserved, and empty input returns no rows.
    Existing columns with the same name as an output column are overwritten, and all others are kept.
    """
    distribute_library(docs_df.sparkSession)
    lexicon = dict(lexicon)

    @arrow_udf(TOXICITY_SCHEMA)
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_score_batch(batch["text"], lexicon) for batch in batches]
        )

    return expand_struct(docs_df, toxicity_udf(sanitized_text()))


def _score_batch(texts: pa.Array, lexicon: Lexicon) -> pa.StructArray:
    tokens, token_ids, offsets = tokenise(texts)
    symbols, strengths = lookup_tokens(tokens, lexicon)
    positions = _find_trigger_line_positions(symbols[token_ids])
    token_ids = token_ids[positions]
    text_ids = np.searchsorted(offsets, positions, side="right") - 1
    symbols = symbols[token_ids]
    outputs, weights = abuse_grammar().run(symbols)

    is_clause_end = np.isin(symbols, END_SYMBOLS)
    clause_ids = lengths_to_offsets(is_clause_end)[:-1]
    clause_text_ids = text_ids[is_clause_end]
    clause_weights = np.bincount(
        clause_ids, weights * strengths[token_ids], len(clause_text_ids)
    )
    matched_clauses = np.flatnonzero(clause_weights)
    ranked_clauses = matched_clauses[
        np.argsort(-clause_weights[matched_clauses], kind="stable")
    ]
    is_worst_clause = np.zeros(len(clause_weights), bool)
    is_worst_clause[
        ranked_clauses[np.unique(clause_text_ids[ranked_clauses], return_index=True)[1]]
    ] = True
    in_worst_clause = is_worst_clause[clause_ids] & ~is_clause_end

    def sum_by_text(
        indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, values, len(texts))

    n_worst_tokens = sum_by_text(text_ids[in_worst_clause])
    worst_tokens = pa.LargeListArray.from_arrays(
        lengths_to_offsets(n_worst_tokens), tokens.take(token_ids[in_worst_clause])
    )
    columns = {
        "score": np.round(
            1 - np.exp(-sum_by_text(clause_text_ids, clause_weights)), SCORE_DIGITS
        ),
        "n_clauses": sum_by_text(clause_text_ids[matched_clauses]),
        "n_insults": sum_by_text(
            text_ids[(outputs == Symbol.INSULT_MATCH) & (symbols == Symbol.INSULT)]
        ),
        "n_threats": sum_by_text(text_ids[outputs == Symbol.THREAT_MATCH]),
        "worst_clause": pc.if_else(
            n_worst_tokens > 0,
            pc.binary_join(worst_tokens, pa.scalar(" ", tokens.type)),
            None,
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_trigger_line_positions(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of all symbols in lines containing an abusive word. The grammar can't match other lines."""
    line_ends = np.flatnonzero(symbols == Symbol.LINE_END)
    has_trigger = np.zeros(len(line_ends), bool)
    has_trigger[
        np.searchsorted(line_ends, np.flatnonzero(np.isin(symbols, TRIGGER_SYMBOLS)))
    ] = True
    return np.flatnonzero(np.repeat(has_trigger, np.diff(line_ends, prepend=-1)))
