"""A keyed permutation of short mixed-radix digit sequences, implemented as a column expression."""

from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from cutline.llm.columns import bind_once

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network whose halves are the digits at even and odd positions.

    Each round adds a keyed SHA-256 of one half to the other, digit by digit, modulo each digit's
    base. The output is therefore always in range, and no cycle walking is needed.
    """

    key: str = field(repr=False)
    backwards: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("the key must not be empty")

    def inverse(self) -> Self:
        """Return the cipher that applies the inverse permutation."""
        return replace(self, backwards=not self.backwards)

    def permute(self, digits: Column, bases: Column, tweak: str) -> Column:
        """Map an array of ``digits``, each less than its entry in ``bases``, to another such array.

        Each ``tweak`` selects an independent permutation.
        """
        rounds = list(range(ROUNDS))[:: -1 if self.backwards else 1]
        sign = -1 if self.backwards else 1

        def apply_round(state: Column, round_index: Column, bases: Column) -> Column:
            fixed_half = F.filter(state, lambda _, pos: pos % 2 != round_index % 2)
            parts = [lit(tweak), round_index, bases, fixed_half, lit(self.key)]
            digest = sha2(concat_ws("|", *[part.cast("string") for part in parts]), 256)

            def shift_digit(digit: Column, pos: Column, digest: Column) -> Column:
                keystream = sha2(concat(digest, pos.cast("string")), 256)
                offset = conv(substring(keystream, 1, 15), 16, 10).cast("long")
                shifted = pmod(digit + sign * offset, bases[pos]).cast("int")
                return when(pos % 2 == round_index % 2, shifted).otherwise(digit)

            return bind_once(
                digest,
                lambda d: transform(state, lambda digit, i: shift_digit(digit, i, d)),
            )

        return bind_once(
            bases,
            lambda bound_bases: aggregate(
                lit(rounds),
                digits.cast("array<int>"),
                lambda state, round_index: apply_round(state, round_index, bound_bases),
            ),
        )
