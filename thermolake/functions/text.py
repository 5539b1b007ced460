"""Whitespace handling that matches the validation rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as surrounding white space: ASCII controls
# 09-0D and 1C-1F, space, NEL, NBSP, and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column) -> Column:
    """Remove surrounding white space, including tabs and carriage returns."""
    return F.btrim(col, F.lit(WHITESPACE))


def is_blank(col: Column) -> Column:
    """True for null text and text that is empty after stripping."""
    return col.isNull() | (strip(col) == F.lit(""))
