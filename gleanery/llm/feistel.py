"""Keyed format-preserving permutations, implemented as Spark SQL expressions.

A value is an array of mixed-radix digits. The digits at even and odd indices form the two halves of
a Feistel network (Black and Rogaway, 2002): each round shifts one half by a keyed hash of the
other. Every round is invertible, so pseudonyms never collide, and no lookup table has to be built,
stored or joined.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.operators.columns import let

_PASSES = 10

# Inclusive bounds of each Unicode range. A character is permuted within its own range.
_ALPHABETS = (
    *("09", "AZ", "az"),
    *(
        "ÀÖ",
        "ØÞ",
        "àö",
        "øþ",
        "Āɏ",
        "Ḁỿ",
    ),  # Accented Latin; the last two ranges are mixed-case
    *("ΑΡ", "ΣΩ", "αρ", "σω"),  # Greek
    *("ЀЏ", "АЯ", "ая", "ѐџ"),  # Cyrillic
    *("\u05d0\u05ea", "\u0621\u063a", "\u0641\u064a"),  # Hebrew and Arabic
)


@dataclass(frozen=True)
class Feistel:
    """A Feistel cipher with a secret key. Set ``inverse`` to apply the inverse permutations."""

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("the key must not be empty")

    def digits(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Permute an array of digits, each below its radix. ``tweak`` selects the permutation."""
        key_digest = F.lit(hashlib.sha256(self.key.encode()).hexdigest())
        rounds = F.sequence(F.lit(1), F.lit(_PASSES))
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_num: Column) -> Column:
            fixed_half = F.filter(state, lambda _, i: (i + round_num) % 2 == 1).cast(
                "string"
            )
            seed = F.sha2(
                F.concat_ws(
                    "|", key_digest, tweak, F.size(state), round_num, fixed_half
                ),
                256,
            )

            def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
                digest = F.sha2(F.concat_ws("|", key_digest, seed, index), 256)
                shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
                shifted = F.pmod(digit + sign * shift, F.get(radices, index)).cast(
                    "int"
                )
                return F.when((index + round_num) % 2 == 0, shifted).otherwise(digit)

            return let(
                seed, lambda s: F.transform(state, lambda x, i: shift_digit(s, x, i))
            )

        initial_state = digits.cast("array<int>")
        return F.aggregate(
            F.reverse(rounds) if self.inverse else rounds, initial_state, apply_round
        )

    def characters(self, text: Column, tweak: Column) -> Column:
        """Permute a string so that digits stay digits and letters stay in their alphabet.

        Other characters are unchanged. Inputs that differ only in case produce outputs that differ
        only in case, unless they contain letters from the two extended Latin ranges.
        """

        def permute(encoded: Column) -> Column:
            new_digits = let(
                encoded["radix"],
                lambda radices: self.digits(encoded["digit"], radices, tweak),
            )
            return F.zip_with(encoded, new_digits, _decode_character)

        return F.array_join(
            let(F.transform(F.split(text, ""), _encode_character), permute), ""
        )


def _encode_character(old: Column) -> Column:
    """Encode a character as a ``digit`` and a ``radix``. The radix is 1 if no alphabet matches."""
    code_point = F.ascii(old)
    ranges = F.lit([[ord(first), ord(last)] for first, last in _ALPHABETS])
    matched_range = F.get(
        F.filter(ranges, lambda bounds: code_point.between(bounds[0], bounds[1])), 0
    )

    def to_struct(bounds: Column) -> Column:
        digit = code_point - bounds[0]
        radix = bounds[1] - bounds[0] + 1
        return F.struct(old.alias("old"), digit.alias("digit"), radix.alias("radix"))

    return let(F.coalesce(matched_range, F.array(code_point, code_point)), to_struct)


def _decode_character(before: Column, digit: Column) -> Column:
    code_point = F.ascii(before["old"]) - before["digit"] + digit
    new_char = F.decode(F.unhex(F.lpad(F.hex(code_point), 4, "0")), "UTF-16BE")
    return F.when(before["radix"] > 1, new_char).otherwise(before["old"])
