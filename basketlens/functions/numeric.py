"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole text that is a plain decimal number: optional sign, digits and at
# most one decimal point.  No padding, exponent or letters.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def round_half_even(col: Column, places: int) -> Column:
    """Scale, round half to even, unscale: the same floats NumPy's ``round`` gives."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def plain_number(col: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    return F.when(col.rlike(PLAIN_DECIMAL), col.cast("double"))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is null."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 unless den > 0."""
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))
