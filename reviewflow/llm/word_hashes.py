"""Texts as arrays of word hashes, and hashes of word windows, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

BATCH_WORDS = 1 << 18
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-xorshift finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, in text order; none if the text is shorter."""
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    total = words[:n].copy()
    for i in range(1, size):
        total = total * MULTIPLIER + words[i:n + i]
    return mixed(total)


def hashed_texts(column: pa.Array, lower: bool) -> Iterator[np.ndarray]:
    """For each text of a column the hashes of its words (runs of non-blanks); a null text has none.

    Texts are hashed together, about ``BATCH_WORDS`` words at a time.
    """
    group: list[list[str]] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        flat = np.array([word for words in group for word in words], dtype=object)
        hashes = pd.util.hash_array(flat) if len(flat) else np.empty(0, np.uint64)
        yield from np.split(hashes, np.cumsum([len(words) for words in group])[:-1]) if group else ()

    for value in column:
        text = value.as_py() or ""
        group.append((text.lower() if lower else text).split())
        size += len(group[-1])
        if size >= BATCH_WORDS:
            yield from flush()
            group, size = [], 0
    yield from flush()
