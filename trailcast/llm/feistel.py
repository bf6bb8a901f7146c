"""A keyed permutation of mixed-radix numbers, as a column expression."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailcast.functions.arrays import array_literal
from trailcast.llm.expressions import let

_ROUNDS = 10


def permute(
    digits: Column, radices: Column, secret: str, tweak: Column, inverse: bool = False
) -> Column:
    """Bijectively map an array of two or more digits, each less than its radix, to another such array.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round adds a SHA-256
    hash of the key and one half to every digit of the other half, modulo its radix. Each combination of
    ``tweak`` and ``radices`` selects its own permutation.
    """
    key = F.lit(hashlib.sha256(secret.encode()).hexdigest())
    rounds, sign = (reversed(range(_ROUNDS)), -1) if inverse else (range(_ROUNDS), 1)

    def apply_round(state: Column, round_no: Column) -> Column:
        other_half = F.filter(state, lambda _, index: (index + round_no) % 2 == 1)
        seed = F.sha2(
            F.concat_ws(
                "|",
                key,
                tweak,
                round_no,
                radices.cast("string"),
                other_half.cast("string"),
            ),
            256,
        )

        def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws("|", seed, index), 256), 1, 15), 16, 10
            ).cast("bigint")
            shifted = F.pmod(digit + sign * shift, F.get(radices, index)).cast("int")
            return F.when((index + round_no) % 2 == 0, shifted).otherwise(digit)

        return let(
            seed,
            lambda seed: F.transform(
                state, lambda digit, index: shift_digit(digit, index, seed)
            ),
        )

    return F.aggregate(
        array_literal(rounds, "int"), digits.cast("array<int>"), apply_round
    )
