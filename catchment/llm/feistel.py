"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

Uses an alternating Feistel network: each round adds a keyed hash of one half to every digit of the other half,
modulo that digit's radix. Rounds are invertible, so distinct inputs never collide, and every digit stays in range
without cycle walking. See Bellare, Ristenpart, Rogaway and Stegers, "Format-preserving encryption" (2009).
"""

import hashlib
import hmac
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    transform,
    when,
)

from catchment.llm.documents import bind_once

NUM_ROUNDS = 10

# Number of hex digits of the hash used per addend. With 60 bits, modulo bias is negligible for any radix.
_ADDEND_DIGITS = 15


@dataclass(frozen=True)
class FeistelCipher:
    """Format-preserving cipher that encrypts with ``key``, or decrypts if ``inverse`` is set."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, domain: str, digits: Column, radices: Column) -> Column:
        """Map ``digits`` to an array with the same ``radices``. Each ``domain`` and format has its own permutation."""
        subkey = hmac.new(
            self.key.encode(), domain.encode(), hashlib.sha256
        ).hexdigest()
        rounds = lit(sorted(range(NUM_ROUNDS), reverse=self.inverse))

        def apply_rounds(moduli: Column) -> Column:
            def apply_round(state: Column, round_idx: Column) -> Column:
                def shift_digit(
                    seed: Column, digit: Column, position: Column
                ) -> Column:
                    hash_prefix = substring(
                        sha2(concat_ws(":", seed, position), 256), 1, _ADDEND_DIGITS
                    )
                    addend = conv(hash_prefix, 16, 10).cast("long") * (
                        -1 if self.inverse else 1
                    )
                    return when(
                        position % 2 == round_idx % 2,
                        pmod(digit + addend, moduli[position]),
                    ).otherwise(digit)

                other_half = F.filter(
                    state, lambda _, position: position % 2 != round_idx % 2
                )
                message = concat_ws(
                    ":",
                    lit(subkey),
                    round_idx,
                    moduli.cast("string"),
                    other_half.cast("string"),
                )
                return bind_once(
                    sha2(message, 256),
                    lambda seed: transform(state, lambda d, i: shift_digit(seed, d, i)),
                )

            return aggregate(rounds, digits.cast("array<long>"), apply_round)

        return bind_once(radices, apply_rounds).cast("array<int>")
