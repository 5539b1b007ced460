"""Words and word shingles of whole texts, hashed with numpy inside Python tasks.

A word is a run of bytes other than ASCII white space (0x20, 0x09 to 0x0D),
with A to Z in lower case. A null text has no words.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: The same words as a regular expression for Spark's SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def words(text: str | None) -> list[bytes]:
    """The words of a text, in order."""
    return text.encode().lower().split() if text else []


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, in order."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive items; none if there are fewer items."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i : i + n]
    return mix(total)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words.

    A text with fewer words gives one hash for its whole sequence, and a text
    without words gives none.
    """
    hashes = word_hashes(words(text))
    return np.unique(runs(hashes, max(1, min(size, len(hashes)))))
