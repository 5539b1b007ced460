"""The numeric rule for measures, and exact conversion to decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermolake.functions.text import strip
from thermolake.schema import DEC_TEXT

# Optional sign, digits with an optional point (one side may be empty), and an
# optional exponent. Java's \d is ASCII only, as the rule requires.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def numeric_text(col: Column, dtype: str = DEC_TEXT) -> Column:
    """Decimal value of a numeric text, or null.

    The text is stripped, must match the number pattern and must be below
    10^13 in magnitude; the cast rounds half away from zero to the scale of
    ``dtype`` and returns null on overflow.
    """
    s = strip(col)
    # A decimal of a number with a huge negative exponent takes minutes to build, and rounds to 0.
    tiny = F.abs(s.try_cast("double")) < 1e-16
    return F.when(s.rlike(NUMBER_PATTERN), F.when(tiny, F.lit(0).cast(dtype)).otherwise(s.try_cast(dtype)))
