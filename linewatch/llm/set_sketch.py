"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each register stores the truncated logarithm of the minimum of one exponentially distributed hash over a set's
elements. The sketch of a union is therefore the element-wise maximum, and similar sets share many register values.
"""

import numpy as np

from linewatch.llm.batches import mix64

NUM_REGISTERS = 160
REGISTER_DTYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20
ELEMENTS_PER_STEP = 1_024

_HASH_MULTIPLIERS = (
    mix64(np.arange(1, NUM_REGISTERS + 1, dtype=np.uint64)).astype(np.uint32)[:, None]
    | 1
)


def sketch(elements: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a set of well-mixed 64-bit hashes."""
    hashes = (elements >> 32).astype(np.uint32)
    minima = np.full(NUM_REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), ELEMENTS_PER_STEP):
        minima = np.minimum(
            minima,
            (_HASH_MULTIPLIERS * hashes[start : start + ELEMENTS_PER_STEP]).min(axis=1),
        )
    exponential = -np.log1p(-(minima + 0.5) / 2**32) / RATE
    return (
        np.floor(1 - np.log(exponential) / np.log(BASE))
        .clip(0, np.iinfo(REGISTER_DTYPE).max)
        .astype(REGISTER_DTYPE)
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity of one sketch to many, from the counts of greater, less and equal registers.

    Returns the maximum-likelihood estimates and their log-likelihood ratios against the most likely similarity at
    or above `threshold`. The maximum has a closed form because the base is close to 1.
    """
    n_greater = (registers > other_registers).sum(axis=1)
    n_less = (registers < other_registers).sum(axis=1)
    n_equal = NUM_REGISTERS - n_greater - n_less
    fraction_a = size / (size + other_sizes)
    fraction_b = 1 - fraction_a

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        exclusive = np.maximum(
            [
                fraction_a - fraction_b * similarity,
                fraction_b - fraction_a * similarity,
            ],
            0,
        )
        p_greater, p_less = -np.log1p(-exclusive * (BASE - 1) / BASE) / np.log(BASE)
        probabilities = np.maximum([p_greater, p_less, 1 - p_greater - p_less], 1e-12)
        return (np.array([n_greater, n_less, n_equal]) * np.log(probabilities)).sum(
            axis=0
        )

    term_a = fraction_a**2 * (n_equal + n_less)
    term_b = fraction_b**2 * (n_equal + n_greater)
    sqrt_discriminant = np.sqrt(
        (term_a - term_b) ** 2 + 4 * n_greater * n_less * (fraction_a * fraction_b) ** 2
    )
    estimate = (term_a + term_b - sqrt_discriminant) / (
        2 * NUM_REGISTERS * fraction_a * fraction_b
    )
    return estimate, log_likelihood(estimate) - log_likelihood(
        np.maximum(estimate, threshold)
    )
