"""A keyed permutation of mixed-radix numbers, as a Spark SQL expression.

Implements an alternating Feistel network with digit-wise modular addition (Bellare, Rogaway and Spies, 2010). The
two halves are the even and odd positions, and the round function is keyed SHA-256. Each position keeps its radix,
so the output is always in range and no cycle-walking is needed. This is not a certified cipher such as FF1.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftboard.llm.expressions import let

ROUNDS = 10


def place(digit: Column, radix: Column | int) -> Column:
    """Build the (digit, radix) struct for one position of a mixed-radix number, where ``0 <= digit < radix``."""
    return F.struct(
        digit.cast("long").alias("digit"), F.lit(radix).cast("long").alias("radix")
    )


def permute(places: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Permute a number given as two or more ``place`` structs. Each key and tweak selects an independent permutation."""
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(number: Column, round_idx: Column) -> Column:
        fixed_half = F.filter(
            number, lambda _, position: position % 2 != round_idx % 2
        )["digit"]
        round_input = F.concat_ws(
            "|",
            key_digest,
            tweak,
            round_idx,
            number["radix"].cast("string"),
            fixed_half.cast("string"),
        )

        def shift_digit(seed: Column, element: Column, position: Column) -> Column:
            offset = F.conv(
                F.substring(F.sha2(F.concat_ws("|", seed, position), 256), 1, 14),
                16,
                10,
            ).cast("long")
            digit = F.pmod(
                element["digit"] + (-offset if inverse else offset), element["radix"]
            )
            return F.when(
                position % 2 == round_idx % 2, place(digit, element["radix"])
            ).otherwise(element)

        return let(
            F.sha2(round_input, 256),
            lambda seed: F.transform(number, lambda x, i: shift_digit(seed, x, i)),
        )

    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(F.reverse(rounds) if inverse else rounds, places, apply_round)
