"""Hash function that maps a visitor id to a bitmap offset."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BITMAP_BITS = 2**48
_MAX_DIGITS = 19


def bit_offset(column: str, num_bits: int, multiplier: int) -> Column:
    """Hash the integer in ``column`` to an offset in a bitmap of ``num_bits``, a power of two.

    This is a polynomial hash: starting from 0, each character of the decimal string updates the
    offset to ``(offset * multiplier + ord(char)) % num_bits``. It is easy to reproduce outside
    Spark, and the offset's low bits give the offset in every smaller bitmap.

    Digits are extracted by division, which is about ten times faster than string operations.
    """
    if not 1 <= num_bits <= MAX_BITMAP_BITS or num_bits & (num_bits - 1):
        raise ValueError(
            f"the bitmap size must be a power of two up to {MAX_BITMAP_BITS}: {num_bits}"
        )
    weights = [
        pow(multiplier, position, num_bits) for position in range(_MAX_DIGITS + 1)
    ]

    def build_digit_term(position: int) -> Column:
        quotient = f"(`{column}` div {10**position})"
        term = f"({ord('0')} + abs({quotient} % 10)) * {weights[position]}"
        return F.expr(f"if({quotient} = 0, 0, {term})" if position else term)

    sign_weight = F.lit(weights)[F.length(F.col(column).cast("string")) - 1].cast(
        "bigint"
    )
    sign_term = F.when(F.col(column) < 0, ord("-") * sign_weight).otherwise(0)
    return sum(map(build_digit_term, range(_MAX_DIGITS)), sign_term) % num_bits
