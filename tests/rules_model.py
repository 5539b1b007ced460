"""A row-at-a-time model of the validation rules, used as a brute-force check.

It follows the written rules directly with Python's strict JSON decoder and
exact decimals, independently of how the Spark expressions implement them.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

MEASURES = [f"{q}_{r}" for r in ["salon", "chambre", "bureau", "exterieur"] for q in ["temperature", "humidity", "air"]]
WS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TSRE = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")
Q15 = Decimal("0.000000000000001")


class _Num:
    def __init__(self, text):
        self.text = text


def _reject_constant(name):
    raise ValueError(name)


def decode(value):
    if value is None:
        return None
    v = value.strip(WS)
    try:
        obj = json.loads(
            v,
            parse_float=_Num,
            parse_int=_Num,
            parse_constant=_reject_constant,
            object_pairs_hook=lambda pairs: dict(pairs),
        )
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def number(value):
    """Exact decimal under the numeric rule, or None."""
    if isinstance(value, _Num):
        text = value.text
    elif isinstance(value, str):
        text = value.strip(WS)
        if not NUM.fullmatch(text):
            return None
    else:
        return None
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    if not d.is_finite() or abs(d) >= Decimal(10) ** 13:
        return None
    q = d.quantize(Q15, rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** 13:
        return None
    return q


def reading_time(text):
    import datetime as dt

    if not isinstance(text, str):
        return None
    m = TSRE.fullmatch(text.strip(WS))
    if not m:
        return None
    frac = (m.group(3) or "")[1:7]
    try:
        base = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    micros = int(frac.ljust(6, "0")) if frac else 0
    return base.replace(microsecond=micros)


def tag(value):
    """(reason, home, ts, measures) for one message text."""
    if value is None or value.strip(WS) == "":
        return "blank", None, None, None
    obj = decode(value)
    if obj is None:
        return "malformed_json", None, None, None
    home, ts = obj.get("home"), obj.get("timestamp")

    def missing(x):
        return x is None or x == ""

    if missing(home) or missing(ts):
        return "missing_key", None, None, None
    t = reading_time(ts)
    if not isinstance(home, str) or t is None:
        return "bad_key", None, None, None
    if any(missing(obj.get(m)) for m in MEASURES):
        return "missing_measure", home, t, None
    values = [number(obj.get(m)) for m in MEASURES]
    if any(v is None for v in values):
        return "non_numeric", home, t, None
    return None, home, t, values
