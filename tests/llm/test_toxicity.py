"""Tests for toxicity scoring. All abusive text here is synthetic test data."""

import math
import random
import re
from pathlib import Path

import pytest

from linewatch.llm import jobs
from linewatch.llm.abuse_lexicon import ENGLISH_LEXICON, learn_lexicon
from linewatch.llm.clause_grammar import CASCADE, MATCH_SYMBOLS, Symbol
from linewatch.llm.toxicity import score_toxicity
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    random_edge_case_text,
    get_executed_plan,
    random_prose,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
TOXIC = [
    "You are an idiot.",
    "What an IDIOT you are!",
    "Worthless, pathetic nonsense.",
    "I will kill you.",
    "Go hang yourself",
    "You deserve to die.",
    "I said you’re a moron.",
    "I don't like you, moron.",
    "It's not that you aren't stupid.",
    'She said "hello". You are scum.',
    'An open "quote\nYou are scum.',
]
HARMLESS = [
    "Take out the trash.",
    "You are not an idiot.",
    "I don't think you are stupid.",
    "I will never hurt you.",
    "You should kill the process.",
    "The battery will die.",
    "He said you are an idiot.",
    "The note read: “You are scum. I hate this.”",
    "Thank you. The clown left.",
    "Nothing to kill.\nYou may rest.",
]


def reference_toxicity_score(text: str) -> float:
    """Score the text by applying each transducer in sequence, without composition or transition tables."""
    tokens = re.findall(r"[\w']+|\S", text.lower().replace("\n", " ¶ "))
    weighted_symbols = [
        (ENGLISH_LEXICON.get(token, (Symbol.WORD,))[0], 1.0) for token in tokens
    ]
    for state, transition in CASCADE:
        for position, (symbol, weight) in enumerate(weighted_symbols):
            state, output, factor = transition(state, symbol)
            weighted_symbols[position] = output, weight * factor
    return 1 - math.exp(
        -sum(weight for symbol, weight in weighted_symbols if symbol in MATCH_SYMBOLS)
    )


def test_scores_by_clause_context_not_keywords(table):
    scored_df = score_toxicity(table(DOCUMENT_SCHEMA, enumerate(TOXIC + HARMLESS)))
    assert sorted(
        row.text for row in scored_df.collect() if row.score >= 0.5
    ) == sorted(TOXIC)
    assert "Exchange" not in get_executed_plan(scored_df)


def test_composed_grammar_matches_sequential_transducers(table):
    rng = random.Random(1)
    vocabulary = 'you i not said will kill die idiot , . " \n a b c'.split(" ")
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 25))) for _ in range(2_000)
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(table(DOCUMENT_SCHEMA, enumerate(texts))), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        [reference_toxicity_score(text) for text in texts], abs=1e-8
    )
    assert len(set(scores)) > 30


def test_handles_edge_case_rows(table):
    long_text = f"{random_prose(1, 900_000)}. Trash. I will hurt you! You fool."
    texts = [
        (None, None),
        (1, ""),
        (2, "Ugly. Dumb."),
        (2, "Ugly. Dumb."),
        (3, long_text),
        (4, random_edge_case_text(1, 500)),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, texts), "score", "worst_clause")
    )
    assert collect_sorted_rows(
        scored_df,
        "doc_id",
        "n_clauses",
        "n_insults",
        "n_threats",
        "worst_clause",
        "`odd.name`",
    ) == [
        (None, 0, 0, 0, None, "own"),
        (1, 0, 0, 0, None, "own"),
        *[(2, 2, 2, 0, "ugly", "own")] * 2,
        (3, 3, 2, 1, "i will hurt you", "own"),
        (4, 0, 0, 0, None, "own"),
    ]
    assert collect_sorted_rows(scored_df.where("score = 0"), "doc_id") == [
        (None,),
        (1,),
        (4,),
    ]


def test_falls_back_to_seed_lexicon_without_both_label_classes(table):
    docs = table(DOCUMENT_SCHEMA, [(n, "blork") for n in range(20)])
    assert (
        learn_lexicon(docs, table(LABEL_SCHEMA, [(n, 1) for n in range(20)]))
        == ENGLISH_LEXICON
    )
    assert (
        learn_lexicon(docs, table(LABEL_SCHEMA, [(n, 0) for n in range(20)]))
        == ENGLISH_LEXICON
    )
    assert (
        learn_lexicon(table(DOCUMENT_SCHEMA, []), table(LABEL_SCHEMA, []))
        == ENGLISH_LEXICON
    )
    assert score_toxicity(table(DOCUMENT_SCHEMA, [])).collect() == []


def test_learns_toxic_stems_and_ignores_other_words_in_near_duplicates(table):
    rng = random.Random(2)
    common_words = words(0, 300)
    insults = [f"blork{suffix}" for suffix in ("a", "en", "ig", "os", "um")]
    texts = [
        " ".join(rng.sample(common_words, 40) + rng.sample(insults, 2 * (n < 40)))
        for n in range(200)
    ]
    texts += [f"{' '.join(words(1, 30))} blorka blorken {n}" for n in range(40)] + [
        None,
        "",
    ]
    labels = [(n, int(n < 40 or n >= 200)) for n in range(len(texts))] + [
        (0, 0),
        (None, 1),
        (50, None),
        (51, 7),
    ]
    lexicon = learn_lexicon(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, enumerate(texts)), "toxic"),
        table(LABEL_SCHEMA, labels),
    )
    assert lexicon.keys() - ENGLISH_LEXICON.keys() == {"blork*"}
    scored_df = score_toxicity(
        table(DOCUMENT_SCHEMA, [(1, "You blorkest!"), (2, "You are not blorkig.")]),
        lexicon,
    )
    assert collect_sorted_rows(scored_df.where("score >= 0.5"), "doc_id") == [(1,)]


def test_job_meets_per_class_recall_on_held_out_documents(spark, sample_source):
    # The default sample holds out only six toxic documents, too few to measure recall.
    source = str(Path(sample_source).with_name("sf0.1"))
    scored_df = jobs.toxicity_scores(spark, source)
    rows = scored_df.join(
        jobs.read_table(spark, source, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == jobs.read_table(spark, source, "documents").count()
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        predictions = [
            row.predicted for row in rows if row.held_out and row.toxic == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 50
