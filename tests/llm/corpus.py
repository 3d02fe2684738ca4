"""Synthetic text generators and pure-Python reference implementations for the tests."""

import random
from collections.abc import Callable, Hashable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　",
    *(
        "  ",
        "   ",
        "\n\n",
        " the",
        "The",
        " don't",
        "'s",
        "'ll",
        "'",
        "1",
        "2024",
        "!",
        "...",
        "$",
        "\x00",
    ),
    *(
        "é",
        "é",
        "̣",
        "ß",
        "İ",
        "Σ",
        "привет",
        "漢字",
        "。",
        "한",
        "\U0001f600",
        "<|endoftext|>",
        "<|end",
    ),
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_prose(seed: int, count: int) -> str:
    """Generate random text in which every third word is a stop word."""
    rng = random.Random(seed)
    return " ".join(
        word if n % 3 else rng.choice(["the", "of", "and"])
        for n, word in enumerate(words(seed, count))
    )


def random_edge_case_text(seed: int, n_fragments: int) -> str:
    return "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=n_fragments))


def family(seed: int, length: int, count: int) -> list[str]:
    """Generate texts of `length` words, each a mutated copy of an earlier one, to cover the full similarity range."""
    rng = random.Random(seed)
    docs = [words(seed, length)]
    while len(docs) < count:
        docs.append(list(rng.choice(docs)))
        for word in words(rng.getrandbits(32), rng.randint(1, 3)):
            docs[-1][rng.randrange(length)] = word
    return [" ".join(doc) for doc in docs]


def make_near_duplicates(seed: int, length: int, count: int) -> list[str]:
    """Generate copies of one text of `length` words, each with up to three words replaced."""
    rng = random.Random(seed)
    copies = [words(seed, length) for _ in range(count)]
    for copy in copies:
        for word in words(rng.getrandbits(32), rng.randint(0, 3)):
            copy[rng.randrange(length)] = word
    return [" ".join(copy) for copy in copies]


def make_templated_texts(seed: int, length: int, count: int) -> list[str]:
    """Generate texts that share an 82% prefix (Jaccard similarity about 0.7), plus near duplicates of every tenth."""
    prefix = words(seed, length * 82 // 100)
    docs = [prefix + words(seed + 1 + n, length - len(prefix)) for n in range(count)]
    return [" ".join(doc) for doc in docs + [doc[length // 6 :] for doc in docs[::10]]]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with output or temporary columns, and one whose name needs quoting."""
    return df.withColumns({name: lit("own") for name in (*names, "_work0", "odd.name")})


def is_similar(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def brute_force_components(
    items: Mapping[Hashable, object], is_linked: Callable
) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    roots = {key: key for key in items}
    for left, right in combinations(items, 2):
        if roots[left] != roots[right] and is_linked(items[left], items[right]):
            low, high = sorted((roots[left], roots[right]))
            roots = {key: low if root == high else root for key, root in roots.items()}
    return roots


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
