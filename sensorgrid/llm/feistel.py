"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    transform,
    when,
)

_ROUNDS = 10


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network whose round function is keyed SHA-256.

    Each `tweak` gives an independent permutation. Set `inverse` to apply the inverse permutation.
    """

    secret: str
    tweak: str = ""
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Map an array of digits, each in ``[0, radix)``, bijectively to another array with the same radices.

        Each round hashes one half of the digits and adds the result to the other half, modulo their radices.
        """
        key = hashlib.sha256(f"{self.tweak}:{self.secret}".encode()).hexdigest()
        first_round, last_round, sign = (
            (_ROUNDS - 1, 0, -1) if self.inverse else (0, _ROUNDS - 1, 1)
        )

        def apply_rounds(radices: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                def is_updated(index: Column) -> Column:
                    return (2 * index < size(state)) == (round_index % 2 == 0)

                def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
                    shift = conv(
                        sha2(concat_ws(":", digest, index), 256).substr(1, 14), 16, 10
                    ).cast("long")
                    return when(
                        is_updated(index), pmod(digit + sign * shift, radices[index])
                    ).otherwise(digit)

                fixed_half = F.filter(state, lambda _, index: ~is_updated(index))
                message = concat_ws(
                    ":",
                    lit(key),
                    round_index,
                    concat(radices, fixed_half).cast("array<string>"),
                )
                return let_bind(
                    sha2(message, 256),
                    lambda digest: transform(
                        state, lambda d, i: shift_digit(digest, d, i)
                    ),
                )

            return aggregate(
                sequence(lit(first_round), lit(last_round)),
                digits.cast("array<long>"),
                apply_round,
            )

        return let_bind(radices.cast("array<long>"), apply_rounds)
