"""Strict integer parsing and integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII decimal digits, nothing else.
INT_PATTERN = r"^[+-]?[0-9]+\z"


def strict_long(col: Column) -> Column:
    """Parse an optionally signed decimal integer fitting 64 bits.

    Blanks, exponents, units and fractions are rejected (null), as are values
    that overflow; ``try_cast`` alone would accept surrounding blanks.
    """
    return F.when(col.rlike(INT_PATTERN), col.try_cast("bigint"))


def strict_int(col: Column) -> Column:
    """Parse an optionally signed decimal integer fitting 32 bits."""
    return F.when(col.rlike(INT_PATTERN), col.try_cast("int"))


def div_toward_zero(num: Column, den: Column | int) -> Column:
    """64-bit integer division truncating toward zero, as ``div`` does
    (the mean of -3 and -4 is -3, not -4 as floor division gives)."""
    den_col = den if isinstance(den, Column) else F.lit(den)
    return F.call_function("div", num.cast("bigint"), den_col.cast("bigint"))
