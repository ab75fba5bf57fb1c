"""A keyed, format-preserving permutation as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

from sigsieve.llm.expressions import let

ROUNDS = 10


def permute(
    symbols: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Map an array of symbols, where symbol i is less than `radices[i]`, one-to-one to an array of the same format.

    Uses a Feistel network whose halves are the even and odd positions. Each round shifts every symbol of one half,
    modulo its radix, by a SHA-256 of the key, the tweak, the round number, its position and the entire other half.
    Every output is in the format, so no cycle walking is needed.
    """
    rounds = (
        sequence(lit(ROUNDS - 1), lit(0))
        if inverse
        else sequence(lit(0), lit(ROUNDS - 1))
    )
    sign = -1 if inverse else 1

    def apply_rounds(radix: Column, context: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def in_active_half(pos: Column) -> Column:
                return (pos + round_index) % 2 == 0

            def shift_symbol(symbol: Column, pos: Column, seed: Column) -> Column:
                shift = conv(
                    substring(sha2(concat(seed, pos.cast("string")), 256), 1, 15),
                    16,
                    10,
                )
                return when(
                    in_active_half(pos),
                    pmod(symbol + sign * shift.cast("long"), radix[pos]),
                ).otherwise(symbol)

            other_half = F.filter(state, lambda _, pos: ~in_active_half(pos)).cast(
                "string"
            )
            seed = sha2(
                concat_ws(
                    "|", lit(key), context, round_index.cast("string"), other_half
                ),
                256,
            )
            return let(
                seed,
                lambda bound_seed: transform(
                    state, lambda symbol, pos: shift_symbol(symbol, pos, bound_seed)
                ),
            )

        return aggregate(rounds, symbols.cast("array<bigint>"), apply_round)

    return let(
        radices,
        lambda radix: let(
            concat(tweak, radix.cast("string")),
            lambda context: apply_rounds(radix, context),
        ),
    )
