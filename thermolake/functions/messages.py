"""Strict decoding of one message text into typed fields.

A message must be exactly one JSON object. Spark's JSON reader stops after the
first complete value, so two cheap wrappers close that gap:

* ``{"k": <text>}`` parsed with a struct schema is null unless the text starts
  with a complete value that is followed by nothing, ``}`` or ``,``;
* ``[<text>]`` has array length 1 only if nothing but ``]`` follows the value.

Both hold only when the text is exactly one value, and the text must begin
with ``{``. Each named field is read as a variant, which keeps its JSON type
and the exact digits of numbers; a repeated name keeps its last value and
names match case-sensitively. Unknown fields are skipped, never built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.functions.text import strip
from thermolake.schema import MESSAGE_FIELDS

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

FIELDS_SCHEMA = "k struct<" + ", ".join(f"`{f}`: variant" for f in MESSAGE_FIELDS) + ">"


def decode(value: Column) -> Column:
    """Struct of the message's known fields as variants, or null if not one strict object."""
    v = strip(value)
    wrapped = F.from_json(F.concat(F.lit('{"k":'), v, F.lit("}")), FIELDS_SCHEMA, JSON_OPTIONS)
    single = F.json_array_length(F.concat(F.lit("["), v, F.lit("]"))) == F.lit(1)
    return F.when(v.startswith("{") & single, wrapped.getField("k"))


def with_body(df: DataFrame, value: str = "value", name: str = "__body") -> DataFrame:
    """Add the decoded body once, behind a generator so that filters on it are not pushed below the parse."""
    return df.select("*", F.inline(F.array(F.struct(decode(F.col(value)).alias(name)))))


#: A number outside strings, after everything since the one before it.
BARE_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def quote_numbers(value: Column) -> Column:
    """JSON text with every number as a string that starts with ``#``, so that parsing keeps it as written."""
    return F.regexp_replace(value, BARE_NUMBER, '$1"#$2"')


def object_keys(value: Column) -> Column:
    """Distinct top-level field names of a message text that is one strict object."""
    return F.array_distinct(F.json_object_keys(strip(value)))

