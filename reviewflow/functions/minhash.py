"""MinHash signatures of hashed shingle sets, vectorised with numpy inside an Arrow-batched UDF.

Spark's higher-order array functions are evaluated row by row without code
generation, so a signature of many hash functions is computed here instead:
for each set, all (hash function x element) values in one numpy operation.
The hash family is the SplitMix64 finaliser applied to ``element XOR seed``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

# SplitMix64 constants: the golden-ratio increment and the two finaliser multipliers.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(30))
    x = x * _M1
    x = x ^ (x >> np.uint64(27))
    x = x * _M2
    return x ^ (x >> np.uint64(31))


def signature(values: np.ndarray, n_hashes: int) -> np.ndarray:
    """Minimum of each of ``n_hashes`` hash functions over the set ``values`` (int64)."""
    seeds = (np.arange(1, n_hashes + 1, dtype=np.uint64) * _GOLDEN)[:, None]
    with np.errstate(over="ignore"):
        h = _mix(values.astype(np.uint64)[None, :] ^ seeds)
    return h.min(axis=1).view(np.int64)


def signature_udf(n_hashes: int):
    """Pandas UDF: array<bigint> set -> array<bigint> signature of length ``n_hashes``."""
    @F.pandas_udf(ArrayType(LongType()))
    def _sig(sets: pd.Series) -> pd.Series:
        return sets.map(lambda s: signature(np.asarray(s, dtype=np.int64), n_hashes))
    return _sig


def shingle_hashes(text: str | None, k: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the k-word shingles of a space-separated text."""
    import xxhash
    if not text:
        return np.empty(0, dtype=np.int64)
    w = text.split(" ")
    hs = {xxhash.xxh64_intdigest(" ".join(w[i:i + k])) for i in range(len(w) - k + 1)}
    return np.sort(np.array(list(hs), dtype=np.uint64).view(np.int64))


def shingles_udf(k: int = 3):
    """Pandas UDF: normalised text -> array<bigint> of shingle hashes."""
    @F.pandas_udf(ArrayType(LongType()))
    def _sh(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_hashes(t, k))
    return _sh
