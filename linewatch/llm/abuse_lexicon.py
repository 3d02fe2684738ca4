"""Lexicon for the abusive-clause grammar: English seed words plus insults learned from labelled documents."""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from linewatch.llm.batches import map_batches, slice_batches, split_words
from linewatch.llm.clause_grammar import Symbol
from linewatch.llm.expressions import sanitized_text
from linewatch.llm.steps import staged
from linewatch.operators.keyed import join_lookup

LINE_END_TOKEN = "¶"
# English words and punctuation, grouped by grammar symbol.
SEED_WORDS = {
    Symbol.PAUSE: ", but only",
    Symbol.STOP: ". ! ? ; 。",
    Symbol.LINE_END: LINE_END_TOKEN,
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.REPORTING: "according alleged called calls claimed claims quoted reported said says shouted told wrote",
    Symbol.NEGATION: "ain't aren't can't didn't doesn't don't isn't never nobody not shouldn't wasn't won't wouldn't",
    Symbol.SPEAKER: "i i'm i've we we're",
    Symbol.TARGET: "he he's her him she she's them they they're ya you you're your yourself yourselves",
    Symbol.INTENT: "deserve deserves going gonna hope i'd i'll let's must shall should wanna want we'll will",
    Symbol.INSULT: (
        "asshole bastard bitch clown cretin disgusting dumb dumbass fool fools freak idiot idiots imbecile jerk "
        "loser losers moron morons parasite pathetic scum scumbag stupid trash ugly vermin worthless"
    ),
    Symbol.VIOLENCE: "behead hang hurt kill lynch murder punch shoot stab strangle torture",
    Symbol.HARM: "bleed die rot suffer",
}
# An entry ending in `*` is a stem and matches every word with that prefix.
STEM_LENGTHS = range(3, 9)
MAX_EXAMPLES = 50_000
MAX_LEARNED_ENTRIES = 10_000
MIN_MENTIONS = 5
MIN_PRECISION = 0.8
VOTING_ROUNDS = 3
MIN_VOTES = 1.5
MIN_VOTES_PER_DOCUMENT = 0.01

type Lexicon = Mapping[str, tuple[Symbol, float]]

ENGLISH_LEXICON: Lexicon = {
    word: (symbol, 1.0)
    for symbol, words in SEED_WORDS.items()
    for word in words.split()
}


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like `split_words`, but lowercase, split off punctuation marks and end each line with `LINE_END_TOKEN`."""
    terminated = pc.binary_join_element_wise(
        texts, *(pa.scalar(text, texts.type) for text in ("\n", ""))
    )
    words, word_ids, offsets = split_words(
        pc.replace_substring(terminated, "\n", f" {LINE_END_TOKEN} ")
    )
    words = pc.replace_substring(pc.utf8_lower(words), "’", "'")
    tokens, token_ids, token_offsets = split_words(
        pc.replace_substring_regex(words, r"[^\pL\pN\pM']", r" \0 ")
    )
    ids_by_word = pa.LargeListArray.from_arrays(token_offsets, token_ids).take(word_ids)
    return (
        pc.utf8_trim(tokens, "'"),
        ids_by_word.values.to_numpy(),
        ids_by_word.offsets.to_numpy()[offsets],
    )


def lookup_tokens(tokens: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Look up each token's symbol and strength by exact match, falling back to the longest matching stem."""
    entries = pa.array(list(lexicon), tokens.type)
    stems = pc.if_else(
        pc.ends_with(entries, "*"), pc.utf8_slice_codeunits(entries, 0, -1), None
    )
    stem_lengths = sorted(
        {len(entry) - 1 for entry in lexicon if entry.endswith("*")}, reverse=True
    )
    stem_matches = (
        pc.index_in(pc.utf8_slice_codeunits(tokens, 0, length), stems)
        for length in stem_lengths
    )
    entry_indices = (
        pc.coalesce(pc.index_in(tokens, entries), *stem_matches)
        .fill_null(-1)
        .to_numpy()
    )
    symbols, strengths = np.array([*lexicon.values(), (Symbol.WORD, 1.0)]).T
    return symbols.astype(np.int8)[entry_indices], strengths[entry_indices]


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Lexicon = ENGLISH_LEXICON,
    max_examples: int = MAX_EXAMPLES,
    max_learned: int = MAX_LEARNED_ENTRIES,
) -> Lexicon:
    """Extend `seeds` with insults, in any language, learned from (doc_id, text) rows and (doc_id, toxic) labels.

    A word or stem is a candidate if nearly all its mentions are in toxic documents; that precision is its strength.
    Many duplicates of one toxic document would make all its rare words candidates too. To counter this, each toxic
    document splits one vote among its candidates in proportion to their votes from the previous round, and those
    explained away by other candidates are dropped. The top `max_learned` entries by votes are kept.

    At most `max_examples` labels are sampled by a hash of their ids. They are broadcast to avoid shuffling the text.

    Labels are ignored if they are not 0 or 1, have a null id or match no document. If a document has several labels,
    the highest is used. Unless both classes are present, only the seeds are returned, as for empty input. Other
    columns are ignored.
    """
    valid_df = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
    )
    # Downsample within each partition so that only about `max_examples` labels reach the task that applies the limit.
    sampled_df = valid_df.where(
        pmod(xxhash64("doc_id"), lit(max(valid_df.count(), 1))) < max_examples
    )
    examples_df = broadcast(
        sampled_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    mentions_df = staged(
        _count_mentions(
            docs.select("doc_id", sanitized_text()).join(examples_df, "doc_id")
        )
    )
    if mentions_df.where("document is null").isEmpty():
        return seeds
    doc_terms_df = join_lookup(
        mentions_df.where("document is not null"),
        _find_candidate_terms(mentions_df),
        ["word"],
    )
    doc_terms_df = staged(
        doc_terms_df.select("document", "entry", "strength").distinct()
    )

    votes_df = doc_terms_df.withColumn("votes", lit(1.0))
    for _ in range(VOTING_ROUNDS):
        norm_df = votes_df.withColumn(
            "votes", col("votes") / F.sum("votes").over(Window.partitionBy("document"))
        )
        agg_df = norm_df.groupBy("entry", "strength").agg(
            F.sum("votes").alias("votes"), count("*").alias("documents")
        )
        votes_df = join_lookup(doc_terms_df.drop("strength"), agg_df, ["entry"])
    terms_df = agg_df.where(
        col("votes")
        >= greatest(lit(MIN_VOTES), col("documents") * MIN_VOTES_PER_DOCUMENT)
    )
    top_terms = (
        terms_df.orderBy(F.round("votes", 6).desc(), "entry")
        .limit(max_learned)
        .collect()
    )
    return {row.entry: (Symbol.INSULT, row.strength) for row in top_terms} | dict(seeds)


def _count_mentions(labelled_df: DataFrame) -> DataFrame:
    """Return (word, document, mentions): one row per word and toxic document, plus per-batch totals for clean ones."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches):
            tokens, ids, offsets = tokenise(batch["text"])
            rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
            rows, ids = np.divmod(pd.unique(rows * len(tokens) + ids), len(tokens))
            is_word = pc.match_substring_regex(tokens, r"^\pL").to_numpy(
                zero_copy_only=False
            )[ids]
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[rows]
            in_toxic = is_word & is_toxic
            clean_counts = np.bincount(ids[is_word & ~is_toxic])
            clean_ids = np.flatnonzero(clean_counts)
            yield [
                tokens.take(ids[in_toxic]),
                batch["doc_id"].take(rows[in_toxic]),
                np.ones(in_toxic.sum(), np.int64),
            ]
            yield [
                tokens.take(clean_ids),
                pa.nulls(len(clean_ids), pa.int64()),
                clean_counts[clean_ids],
            ]

    return map_batches(
        labelled_df, count_batches, "word string, document long, mentions long"
    )


def _find_candidate_terms(mentions_df: DataFrame) -> DataFrame:
    """Return (word, entry, strength): the best candidate among each word and its stems, by evidence, then length."""
    words_df = mentions_df.groupBy("word").agg(
        count("document").alias("toxic"), F.sum("mentions").alias("mentions")
    )
    stem_exprs = (
        f"if(length(word) > {length}, left(word, {length}) || '*', null)"
        for length in STEM_LENGTHS
    )
    entries_df = (
        staged(words_df)
        .selectExpr("*", f"explode(array(word, {', '.join(stem_exprs)})) as entry")
        .dropna()
    )
    totals_df = entries_df.groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("mentions").alias("mentions")
    )
    candidates_df = totals_df.selectExpr(
        "entry",
        "toxic",
        "toxic / (mentions + 1) as strength",
        f"toxic - {MIN_PRECISION} * mentions as evidence",
    ).where(f"toxic >= {MIN_MENTIONS} and strength >= {MIN_PRECISION}")
    best_candidate = F.max(
        struct("evidence", F.length("entry"), "entry", "strength")
    ).alias("best")
    matched_df = join_lookup(
        entries_df.where("toxic > 0").select("word", "entry"), candidates_df, ["entry"]
    )
    return (
        matched_df.groupBy("word")
        .agg(best_candidate)
        .select("word", "best.entry", "best.strength")
    )
