"""Document fingerprints: sketches that keep a fixed fraction of all shingle hashes.

A fingerprint keeps every hash of a five-word shingle that lies below a fixed
share of the hash range. So a long document has a long fingerprint, two
fingerprints can be merged, and a short document can be looked for in a much
longer one. A document that would keep fewer than ``LEAST`` hashes keeps its
``LEAST`` smallest ones, so short texts are compared exactly.

A fingerprint is base64 text of little-endian unsigned 64-bit integers: the
bound below which it is complete, then its hashes in rising order.
"""

from __future__ import annotations

from base64 import b64decode, b64encode

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

from thermolake.llm.words import shingles

#: One in this many shingle hashes is kept.
SCALE = 8
LEAST = 32
_WHOLE = np.uint64(2**64 - 1)


def sketch(text: str | None, scale: int = SCALE, least: int = LEAST) -> str:
    """Fingerprint of a whole text; null, empty and blank texts have the same fingerprint."""
    hashes = shingles(text)
    bound = np.uint64(2**64 // scale)
    kept = max(int(np.searchsorted(hashes, bound)), min(least, len(hashes)))
    if kept == len(hashes):
        bound = _WHOLE
    elif kept == least:
        bound = max(bound, hashes[kept])
    return _encode(bound, hashes[:kept])


def _encode(bound: np.uint64, hashes: np.ndarray) -> str:
    return b64encode(np.concatenate([np.array([bound], "<u8"), hashes.astype("<u8")]).tobytes()).decode()


def _decode(fingerprint: str) -> tuple[np.uint64, np.ndarray]:
    values = np.frombuffer(b64decode(fingerprint), "<u8")
    return values[0], values[1:]


def _shared(a: str, b: str) -> tuple[np.ndarray, np.ndarray, int]:
    """The parts of two fingerprints in which both are complete, and how many hashes these share."""
    (bound_a, in_a), (bound_b, in_b) = _decode(a), _decode(b)
    bound = min(bound_a, bound_b)
    in_a, in_b = in_a[in_a < bound], in_b[in_b < bound]
    return in_a, in_b, len(np.intersect1d(in_a, in_b, assume_unique=True))


def jaccard(a: str, b: str) -> float:
    """Estimated share of common shingles among all shingles of two texts; 1 if neither has any."""
    in_a, in_b, common = _shared(a, b)
    together = len(in_a) + len(in_b) - common
    return common / together if together else float(a == b)


def contained(a: str, b: str) -> float | None:
    """Estimated share of the first text's shingles that the second has; null if none can be compared."""
    in_a, _, common = _shared(a, b)
    return common / len(in_a) if len(in_a) else None


def merged(a: str, b: str) -> str:
    """Fingerprint of two texts' shingles together."""
    in_a, in_b, _ = _shared(a, b)
    return _encode(min(_decode(a)[0], _decode(b)[0]), np.union1d(in_a, in_b))


@pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint column of a text column; null counts as empty."""
    return text.map(sketch, na_action=None)


@pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness from 0 to 1 of two fingerprint columns; null if either is."""
    return pd.Series([None if x is None or y is None else jaccard(x, y) for x, y in zip(a, b)], dtype="float64")


@pandas_udf(DoubleType())
def containment(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of the first column's text that the second holds; null if either is null or nothing can be compared."""
    return pd.Series([None if x is None or y is None else contained(x, y) for x, y in zip(a, b)], dtype="float64")
