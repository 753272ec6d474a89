"""A keyed permutation over arrays of bounded integers, implemented as a Spark SQL expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tapeline.llm.corpus import let

ROUNDS = 10


def field(value: Column, low: Column | int, size: Column | int) -> Column:
    """Build a field struct for an integer constrained to the range ``[low, low + size)``."""
    low = lit(low).cast("long")
    size = lit(size).cast("long")
    return struct((value - low).alias("digit"), low.alias("low"), size.alias("size"))


def permute(fields: Column, key: str, tweak: Column, inverse: bool = False) -> Column:
    """Apply the keyed permutation, or its inverse, to an array of fields and return the resulting values.

    Uses an alternating Feistel network whose halves are the fields at even and odd indices. Each round computes a
    SHA-256 digest of the key, the tweak and one half, and uses it to shift each field in the other half modulo its
    size. The result is a bijection on the fields' ranges, so no cycle walking is needed.
    """

    def apply_network(fields: Column) -> Column:
        def apply_round(digits: Column, round_number: Column) -> Column:
            def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
                size = fields[index]["size"]
                shift = pmod(xxhash64(digest, index), size) * (-1 if inverse else 1)
                return when(
                    (index + round_number) % 2 == 0, pmod(digit + shift, size)
                ).otherwise(digit)

            fixed_half = F.filter(
                digits, lambda _, index: (index + round_number) % 2 == 1
            ).cast("array<string>")
            digest = sha2(
                concat_ws(
                    "|", lit(key), tweak, F.size(digits), round_number, fixed_half
                ),
                256,
            )
            return let(
                digest,
                lambda digest: transform(
                    digits, lambda digit, index: shift_digit(digest, digit, index)
                ),
            )

        round_numbers = sequence(lit(0), lit(ROUNDS - 1))
        digits = aggregate(
            reverse(round_numbers) if inverse else round_numbers,
            fields["digit"],
            apply_round,
        )
        return zip_with(digits, fields["low"], lambda digit, low: digit + low)

    return let(fields, apply_network)
