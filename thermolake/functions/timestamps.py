"""The reading-time rule: which texts name an instant, and which instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermolake.functions.text import strip

# yyyy-MM-dd, a space or T, HH:mm:ss, an optional fraction and an optional zone
# suffix (Z or +HH:MM / -HH:MM), which is accepted and ignored.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def parse_reading_time(text: Column) -> Column:
    """Wall-clock instant named by a reading-time text, or null.

    The text is stripped and must match the pattern; the date and time must be
    real (no 30 February, no hour 24). Fractions are kept to the microsecond.
    """
    s = strip(text)
    date = F.regexp_extract(s, TIMESTAMP_PATTERN, 1)
    time = F.regexp_extract(s, TIMESTAMP_PATTERN, 2)
    frac = F.substring(F.regexp_extract(s, TIMESTAMP_PATTERN, 3), 1, 7)
    wall = F.concat(date, F.lit(" "), time, frac)
    return F.when(s.rlike(TIMESTAMP_PATTERN), wall.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (also when negative)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
