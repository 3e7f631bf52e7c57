"""Find benchmark passages in texts, also with small edits, by the q-gram lemma.

A benchmark passage with at most e edits shares at least m + 1 - q * (e + 1) character
q-grams with its source of m characters, all within e diagonals of each other. Shared
q-grams are counted in overlapping bands of diagonals, for every window of an item;
windows that reach the bound are verified by a banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from reviewflow.llm.tables import read, stored
from reviewflow.llm.word_hashes import mixed

Q = 10
WINDOW = 120
EDITS = 0.08
# Shorter items say too little to tell an edited copy from common speech: only exact copies count.
EXACT_BELOW = 40
# Benchmark text is searched in blocks of so many characters, each sent to the executors.
BLOCK_CHARS = 4_000_000
FILTER_BITS = 22
BASE = 0x9E3779B97F4A7C15

FOUND = ArrayType(StructType([StructField("item_id", LongType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType()), StructField("edits", IntegerType())]))


def normal(text: str) -> str:
    """Lower case with single blanks."""
    return " ".join(text.lower().split())


def grams(text: str) -> np.ndarray:
    """Hashes of all runs of Q characters."""
    one = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    if len(one) < Q:
        return one[:0]
    power = [np.uint64(pow(BASE, k, 1 << 64)) for k in range(9)]
    two = one[:-1] * power[1] + one[1:]
    four = two[:-2] * power[2] + two[2:]
    eight = four[:-4] * power[4] + four[4:]
    return mixed(eight[:-2] * power[2] + two[8:])


def codes(text: str) -> np.ndarray:
    """The characters of a text as numbers above 0."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)


class Passages:
    """Benchmark items, indexed by q-gram."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [(item, codes(text)) for item, text in items]
        found = [grams(text) for _, text in items]
        size = [len(x) for x in found]
        keys = np.concatenate(found)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(size)), size)[order]
        self.offset = np.concatenate([np.arange(n) for n in size])[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[(self.keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        self.length = np.minimum([len(text) for _, text in items], WINDOW)
        self.edits = np.where(self.length < EXACT_BELOW, 0, self.length * EDITS).astype(np.int64)
        # Items without a q-gram, by their text.
        self.tiny: dict[str, list[int]] = {}
        for item, text in items:
            if len(text) < Q:
                self.tiny.setdefault(text, []).append(item)
        self.least = np.maximum(1, self.length + 1 - Q * (self.edits + 1))

    def regions(self, text: str) -> Iterator[tuple[int, int, np.ndarray]]:
        """(item, first diagonal, starts) of each band of diagonals where windows of the item share
        enough q-grams with the text; ``starts`` are these windows' places in the item."""
        hashes = grams(text)
        at = np.flatnonzero(self.seen[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        low = np.searchsorted(self.keys, hashes[at])
        count = np.searchsorted(self.keys, hashes[at], side="right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        if not len(at):
            return
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, offset = self.item[entry], self.offset[entry]
        shift = np.int64(1 << 40)
        band = item * shift + (np.repeat(at, count) - offset) // (self.edits[item] + 1) + shift // 2
        # Bands are two steps wide and one step apart, so every alignment lies whole in one of them.
        found, group, shared = np.unique(np.concatenate((band, band - 1)), return_inverse=True, return_counts=True)
        enough = shared >= self.least[found // shift]
        kept = np.flatnonzero(enough[group])
        kept = kept[np.argsort(group[kept], kind="stable")]
        offsets = np.split(np.concatenate((offset, offset))[kept], np.cumsum(shared[enough])[:-1])
        for b, places in zip(found[enough].tolist(), offsets):
            i = b >> 40
            held = int(self.length[i]) - Q + 1
            total = np.append(0, np.cumsum(np.bincount(places, minlength=len(self.items[i][1]) - Q + 1)))
            starts = np.flatnonzero(total[held:] - total[:-held] >= self.least[i])
            if len(starts):
                yield i, (b % (1 << 40) - (1 << 39)) * int(self.edits[i] + 1), starts

    def find(self, text: str) -> list[dict]:
        """The items found in a text, with the stretch found and the fewest edits of any window."""
        best = {item: [0, len(text), 0] for item in self.tiny.get(text, [])}
        chars = None
        for i, first, starts in self.regions(text):
            if chars is None:
                # Beyond its ends the text has characters that equal none.
                chars = np.pad(codes(text), 2 * WINDOW)
            item, passage = self.items[i]
            allowed = int(self.edits[i])
            begin, end, edits = aligned(passage, starts, int(self.length[i]), chars, first + 2 * WINDOW, 2 * (allowed + 1))
            near = edits <= allowed
            if near.any():
                s, e = max(0, int(begin[near].min()) - 2 * WINDOW), min(len(text), int(end[near].max()) - 2 * WINDOW)
                old = best.setdefault(item, [s, e, allowed])
                best[item] = [min(old[0], s), max(old[1], e), min(old[2], int(edits.min()))]
        return [{"item_id": k, "start": s, "end": e, "edits": n} for k, (s, e, n) in sorted(best.items())]


def aligned(passage: np.ndarray, starts: np.ndarray, length: int, text: np.ndarray, first: int,
            width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of ``length`` characters of ``passage``: begin and end of the part of ``text`` that
    it turns into with the fewest edits on ``width`` diagonals from ``first`` on, and these edits."""
    band = np.arange(width)[:, None]
    at = first + starts + band
    # A cost is edits * width + the diagonal on which the alignment begins.
    cost = np.broadcast_to(band, at.shape)
    for i in range(length):
        new = cost + width * (text[at + i] != passage[starts + i])
        new[:-1] = np.minimum(new[:-1], cost[1:] + width)
        cost = np.minimum.accumulate(new - width * band) + width * band
    last = cost.argmin(axis=0)
    least = cost.min(axis=0)
    return first + starts + least % width, first + starts + length + last, least // width


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits): benchmark items (item_id, text) found in texts.

    An item is found where any ``WINDOW`` characters of it in a row, or all of a shorter
    item, occurs with at most ``EDITS`` edits a character. Items under ``EXACT_BELOW``
    characters must occur exactly, and those under ``Q`` be the whole text. Case and spacing
    do not count; start and end are characters of the lower-cased text with single blanks.
    Null and empty texts hold nothing; null and empty items are not searched.
    The benchmark goes to the executors in blocks of bounded size, one pass each.
    """
    spark = docs.sparkSession

    def search(items: list[tuple[int, str]]) -> DataFrame:
        passages = spark.sparkContext.broadcast(Passages(items))

        @F.arrow_udf(FOUND)
        def find(column: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())]))
            return pa.array([passages.value.find(normal(text.as_py() or "")) for text in column], kind)

        return docs.select("doc_id", F.inline(find("text")))

    found, block, size = [], [], 0
    for item in benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").toLocalIterator():
        text = normal(item["text"])
        if text:
            block.append((item["item_id"], text))
            size += len(text)
        if size >= BLOCK_CHARS:
            found.append(search(block))
            block, size = [], 0
    if block:
        found.append(search(block))
    result = spark.createDataFrame([], "doc_id long, item_id long, start int, end int, edits int")
    for part in found:
        result = part if part is found[0] else result.union(part)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; rows without a doc_id stay."""
    leaking = stored(leaks(docs, benchmark).select("doc_id").distinct(), "leaking")
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks(read(spark, base, "documents"), read(spark, base, "benchmark"))
