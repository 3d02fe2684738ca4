"""A keyed, format-preserving permutation of short values, using built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
)

from linewatch.llm.expressions import let

ROUNDS = 10


def permute(symbols: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed bijection to an array of symbols, each in the range [0, radix).

    This is a Feistel network whose halves are the even and odd positions. Each round adds a keyed SHA-256 hash
    of one half to the other, element-wise, so any length and any mix of radices works without overflow.
    """

    def apply_network(radices: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            fixed_half = F.filter(state, lambda _, i: (i + round_number) % 2 == 1)
            hash_input = concat_ws(
                "|",
                key,
                round_number,
                concat(radices, fixed_half).cast("array<string>"),
            )

            def shift_active_half(digest: Column) -> Column:
                def shift_symbol(symbol: Column, i: Column) -> Column:
                    shifted = (
                        symbol + pmod(xxhash64(digest, i), radices[i])
                    ) % radices[i]
                    return when((i + round_number) % 2 == 0, shifted).otherwise(symbol)

                return transform(state, shift_symbol)

            return let(sha2(hash_input, 256), shift_active_half)

        return aggregate(
            sequence(lit(1), lit(ROUNDS)), symbols.cast("array<long>"), apply_round
        )

    return let(radices.cast("array<long>"), apply_network)
