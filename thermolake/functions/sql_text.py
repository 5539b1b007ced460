"""The validation rules as Spark SQL expression text.

Long rule chains built from Column objects cost one call from Python into the
JVM per node, which adds about a second to every query that validates
messages, whatever the data size. The same rules written as SQL text are
parsed inside the JVM in one call per output column. The patterns, the
whitespace set and the JSON options are the shared constants of the Column
helpers.
"""

from __future__ import annotations

from thermolake.functions.messages import BARE_NUMBER, FIELDS_SCHEMA, JSON_OPTIONS
from thermolake.functions.numbers import NUMBER_PATTERN
from thermolake.functions.text import WHITESPACE
from thermolake.functions.timestamps import TIMESTAMP_PATTERN


def literal(text: str) -> str:
    """A Spark SQL string literal holding exactly ``text``."""
    out = []
    for ch in text:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 32 or ord(ch) > 126:
            out.append("\\u%04x" % ord(ch))
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


WS = literal(WHITESPACE)
TS_PATTERN = literal(TIMESTAMP_PATTERN)
NUM_PATTERN = literal(NUMBER_PATTERN)
#: The usual forms of numbers and times, a part of what the rules accept.
PLAIN_NUMBER = literal(r"^-?[0-9]{1,12}([.][0-9]{1,15})?$")
PLAIN_TIME = literal("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
OPTIONS = "map(" + ", ".join(f"{literal(k)}, {literal(v)}" for k, v in JSON_OPTIONS.items()) + ")"
SCHEMA = literal(FIELDS_SCHEMA)


def name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def strip(x: str) -> str:
    return f"btrim({x}, {WS})"


def strip_object(x: str) -> str:
    """Stripped text; one that starts and ends as a JSON object needs no stripping."""
    return f"CASE WHEN startswith({x}, '{{') AND endswith({x}, '}}') THEN {x} ELSE {strip(x)} END"


def parse_fields(s: str) -> str:
    """The known fields of a stripped text as variants."""
    return f"from_json(concat('{{\"k\":', {s}, '}}'), {SCHEMA}, {OPTIONS}).k"


def decode_stripped(s: str) -> str:
    """The known fields of a stripped text, or null unless it is exactly one JSON object."""
    return f"CASE WHEN startswith({s}, '{{') AND json_array_length(concat('[', {s}, ']')) = 1 THEN {parse_fields(s)} END"


def quote_numbers(s: str) -> str:
    """JSON text with every number as a string that starts with ``#``, so that parsing keeps it as written."""
    return f"regexp_replace({s}, {literal(BARE_NUMBER)}, '$1\"#$2\"')"


def reading_time(x: str) -> str:
    """The instant a text names; the usual form is read without taking it apart."""
    s = strip(x)
    parts = [f"regexp_extract({s}, {TS_PATTERN}, {i})" for i in (1, 2, 3)]
    wall = f"concat({parts[0]}, ' ', {parts[1]}, substring({parts[2]}, 1, 7))"
    return (
        f"CASE WHEN {x} RLIKE {PLAIN_TIME} THEN try_cast({x} AS timestamp_ntz) "
        f"WHEN {s} RLIKE {TS_PATTERN} THEN try_cast({wall} AS timestamp_ntz) END"
    )


def written_number(s: str, dtype: str) -> str:
    """Decimal value of a number's text.

    A decimal of a number with a huge negative exponent takes minutes to build, and rounds to 0.
    """
    tiny = f"abs(try_cast({s} AS double)) < 1e-16"
    return f"CASE WHEN {tiny} THEN CAST(0 AS {dtype}) ELSE try_cast({s} AS {dtype}) END"


def numeric_text(x: str, dtype: str) -> str:
    """Value of a text under the numeric rule; the usual form needs no stripping and no guard."""
    s = strip(x)
    return (
        f"CASE WHEN {x} RLIKE {PLAIN_NUMBER} THEN try_cast({x} AS {dtype}) "
        f"WHEN {s} RLIKE {NUM_PATTERN} THEN {written_number(s, dtype)} END"
    )


def missing(kind: str, text: str) -> str:
    """Absent (no type), JSON null (VOID) or the empty string."""
    return f"({kind} IS NULL OR {kind} = 'VOID' OR ({kind} = 'STRING' AND {text} = ''))"


def is_number(kind: str) -> str:
    return f"({kind} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR startswith({kind}, 'DECIMAL'))"
