"""Fragments for the reference SQL (DuckDB dialect) that the query tests compare against.

DuckDB averages decimals as doubles, so exact means are written with integer
arithmetic on the unscaled values: a decimal(p,15) prints all 15 decimals, so
dropping the point gives its unscaled integer, and the mean rounded half away
from zero to n places is sign(S) * floor((2|S|10^n + N 10^15) / (2 N 10^15)) / 10^n.
"""

from __future__ import annotations

SCALE = 10**15


def unscaled(expr: str) -> str:
    return f"CAST(replace(CAST(({expr}) AS VARCHAR), '.', '') AS HUGEINT)"


def mean(expr: str, places: int) -> str:
    """Exact mean of a scale-15 decimal expression, rounded half away from zero, as DOUBLE."""
    u, p = unscaled(expr), 10**places
    n = f"count({expr})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST(sign(sum({u})) * "
        f"((2 * abs(sum({u})) * {p} + {n} * {SCALE}) // (2 * {n} * {SCALE})) AS DOUBLE) / {p} END)"
    )


def corr(x: str, y: str, places: int | None = None) -> str:
    """Population Pearson correlation over rows where both are non-null; NULL if undefined."""
    both = f"({x}) IS NOT NULL AND ({y}) IS NOT NULL"
    xs, ys = f"(CASE WHEN {both} THEN {x} END)", f"(CASE WHEN {both} THEN {y} END)"
    c = f"corr(CAST({xs} AS DOUBLE), CAST({ys} AS DOUBLE))"
    if places is not None:
        c = f"round({c}, {places})"
    return f"(CASE WHEN count({xs}) < 2 OR min({xs}) = max({xs}) OR min({ys}) = max({ys}) THEN NULL ELSE {c} END)"


def union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)
