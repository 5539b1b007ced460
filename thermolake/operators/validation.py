"""Tag every message with the first validation rule it fails.

The rules, in order: ``blank`` (null or white space only), ``malformed_json``
(not exactly one strict JSON object), ``missing_key`` (home or timestamp
absent, null or empty), ``bad_key`` (home not a string, or a timestamp that
does not name a real wall-clock instant), ``missing_measure`` (a measure
absent, null or empty) and ``non_numeric`` (a measure that is not a number
below 10^13). A message that passes all of them is a valid reading.

All rules are column expressions, so a scan of the raw zone is parsed once
and never leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.functions import sql_text as sql
from thermolake.functions.numbers import numeric_text
from thermolake.functions.timestamps import parse_reading_time
from thermolake.schema import DEC_TEXT, HOME, MEASURES, TS


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def tag_messages(df: DataFrame, value: str = "value", dtype: str = DEC_TEXT) -> DataFrame:
    """Add ``reason`` (first failing rule or null), ``home``, ``ts`` and the 12 measures.

    ``home`` is the body's home string and ``ts`` its parsed reading time; they
    are null when the message cannot supply them. Measures hold their exact
    value under the numeric rule, or null. Extra fields are ignored.

    The work is staged in projections (strip; parse; field types and texts;
    values; outcome) so that each expression is evaluated once per message, and the
    stages are SQL text so that building the plan takes a few calls.
    """
    keep = [sql.name(c) for c in df.columns]
    fields = [HOME, TS] + MEASURES
    v = sql.name(value)
    stripped = df.selectExpr(*keep, f"{sql.strip_object(v)} AS __s")
    parsed = stripped.selectExpr(*keep, "__s", f"{sql.decode_stripped('__s')} AS __b", "(__s IS NULL OR __s = '') AS __blank")
    typed = parsed.selectExpr(
        *keep,
        "__s",
        "__blank",
        "__b IS NULL AS __bad_json",
        *[f"schema_of_variant(__b.{sql.name(f)}) AS __k_{f}" for f in fields],
        *[f"CAST(__b.{sql.name(f)} AS STRING) AS __t_{f}" for f in fields],
    )
    # Variants hold numbers with an exponent as doubles. Only messages with such a number are parsed again, as written.
    inexact = " OR ".join(f"__k_{m} = 'DOUBLE'" for m in MEASURES)
    typed = typed.selectExpr("*", f"CASE WHEN {inexact} THEN {sql.parse_fields(sql.quote_numbers('__s'))} END AS __w")
    no_measure = " OR ".join(sql.missing(f"__k_{m}", f"__t_{m}") for m in MEASURES)
    valued = typed.selectExpr(
        *keep,
        "__blank",
        "__bad_json",
        f"({sql.missing('__k_home', '__t_home')} OR {sql.missing('__k_timestamp', '__t_timestamp')}) AS __no_key",
        "__k_home = 'STRING' AS __home_ok",
        "CASE WHEN __k_home = 'STRING' THEN __t_home END AS __home",
        f"CASE WHEN __k_timestamp = 'STRING' THEN {sql.reading_time('__t_timestamp')} END AS __ts",
        f"({no_measure}) AS __no_measure",
        *[
            f"CASE WHEN __k_{m} = 'STRING' THEN {sql.numeric_text(f'__t_{m}', dtype)} "
            f"WHEN __k_{m} = 'DOUBLE' THEN {sql.written_number(f'substring(CAST(__w.{m} AS STRING), 2)', dtype)} "
            f"WHEN {sql.is_number(f'__k_{m}')} THEN try_cast(__t_{m} AS {dtype}) END AS {m}"
            for m in MEASURES
        ],
    )
    bad_measure = " OR ".join(f"{m} IS NULL" for m in MEASURES)
    reason = (
        "CASE WHEN __blank THEN 'blank' WHEN __bad_json THEN 'malformed_json' "
        "WHEN __no_key THEN 'missing_key' WHEN NOT __home_ok OR __ts IS NULL THEN 'bad_key' "
        f"WHEN __no_measure THEN 'missing_measure' WHEN {bad_measure} THEN 'non_numeric' END"
    )
    tags = f"struct({reason} AS reason, __home AS home, __ts AS ts, {', '.join(MEASURES)})"
    # The generator is an optimisation barrier: filters on the tags stay above
    # it instead of being pushed down with a copy of the JSON parse inlined.
    return valued.selectExpr(*keep, f"inline(array({tags}))")


def _empty(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name) == F.lit(""))


def tag_source_rows(df: DataFrame, dtype: str = DEC_TEXT) -> DataFrame:
    """Validate CSV export rows whose fields are all text.

    A row is valid when home and timestamp are not null or empty, the
    timestamp names a real instant, and every measure is present and numeric.
    Adds ``reason``, ``ts`` and the measures as decimals.
    """
    ts_value = parse_reading_time(F.col(TS))
    values = {m: numeric_text(F.col(m), dtype) for m in MEASURES}
    reason = (
        F.when(_empty(HOME) | _empty(TS), F.lit("missing_key"))
        .when(ts_value.isNull(), F.lit("bad_key"))
        .when(_any([_empty(m) for m in MEASURES]), F.lit("missing_measure"))
        .when(_any([values[m].isNull() for m in MEASURES]), F.lit("non_numeric"))
    )
    others = [c for c in df.columns if c not in MEASURES]
    return df.select(
        *others, reason.alias("reason"), ts_value.alias("ts"), *[values[m].alias(m) for m in MEASURES]
    )
