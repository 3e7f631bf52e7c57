"""Passages that repeat across documents, found with distributed sparse suffixes.

Suffixes of a text are kept only where a window of words has its smallest hash, so equal
passages keep suffixes at the same places. Suffixes with equal leading words are brought
together by hash. Where several documents have them, every passage of ``MIN_WORDS`` words
around them is compared across all these documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from reviewflow.llm.tables import read, stored
from reviewflow.llm.word_hashes import hashed_texts, windows

MIN_WORDS = 50
# A passage of MIN_WORDS has a suffix in its first SPAN words that shares at least LEAD more.
SPAN = 16
LEAD = MIN_WORDS - SPAN + 1
SEED_WORDS = 6
BLOCK = 1 << 16

SUFFIXES = ArrayType(StructType([
    StructField("lead", LongType()), StructField("passages", BinaryType()), StructField("places", BinaryType())]))
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def sparse_suffixes(words: np.ndarray) -> list[tuple[int, bytes, bytes]]:
    """The kept suffixes: a hash of the leading words, 32-bit hashes of the successive passages of
    MIN_WORDS words that have their smallest seed there, and the places where the first of them starts.

    Suffixes alike in all this, as in a line that a text repeats, are one with several places.
    """
    passages = windows(words, MIN_WORDS).astype(np.uint32)
    if not len(passages):
        return []
    leads = windows(words, LEAD).view(np.int64)
    view = np.lib.stride_tricks.sliding_window_view(windows(words, SEED_WORDS)[:len(leads)], SPAN)
    at = np.concatenate([view[i:i + BLOCK].argmin(axis=1) + np.arange(i, min(i + BLOCK, len(view)))
                         for i in range(0, len(view), BLOCK)])
    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    packed, ends = passages.tobytes(), np.append(starts[1:], len(at))
    found: dict[tuple[int, bytes], list[int]] = {}
    for lead, start, end in zip(leads[at[starts]].tolist(), starts.tolist(), ends.tolist()):
        found.setdefault((lead, packed[4 * start:4 * end]), []).append(start)
    return [(lead, own, np.array(places, np.int32).tobytes()) for (lead, own), places in found.items()]


@F.arrow_udf(SUFFIXES)
def text_suffixes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("lead", pa.int64()), ("passages", pa.binary()), ("places", pa.binary())]))
    for column in columns:
        rows, ends = [], [0]
        for words in hashed_texts(column, lower=False):
            rows += sparse_suffixes(words)
            ends.append(len(rows))
        lead, passages, places = zip(*rows) if rows else ((), (), ())
        values = pa.StructArray.from_arrays(
            [pa.array(lead, pa.int64()), pa.array(passages, pa.binary()), pa.array(places, pa.binary())],
            ["lead", "passages", "places"])
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values).cast(kind)


@F.arrow_udf(ArrayType(IntegerType()))
def unpacked(packed: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(x.as_py(), np.int32) for x in packed], pa.list_(pa.int32()))


@F.arrow_udf(SPANS)
def joined_spans(places: pa.Array, offsets: pa.Array) -> pa.Array:
    """For each document the stretches that its repeated passages cover. A passage starts ``offset``
    words after each of its packed places."""
    found = []
    for packed, steps in zip(places.to_pylist(), offsets.to_pylist()):
        if not packed:
            found.append([])
            continue
        counts = np.array([len(x) // 4 for x in packed])
        start = np.unique(np.frombuffer(b"".join(packed), np.int32) + np.repeat(np.array(steps, np.int32), counts))
        new = np.flatnonzero(start[1:] > start[:-1] + MIN_WORDS)
        first, last = start[np.append(0, new + 1)], start[np.append(new, len(start) - 1)]
        found.append([{"start": s, "end": e + MIN_WORDS} for s, e in zip(first.tolist(), last.tolist())])
    return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, later) for documents with a passage of MIN_WORDS words or more that another has too.

    ``spans`` are all such passages, ``later`` those that a document of smaller doc_id has
    already; both are [start, end) in words (runs of non-blanks), overlapping ones joined.
    Short, empty and null texts have none; rows that repeat a doc_id count as one document,
    and rows without a doc_id are not compared.
    """
    suffixes = (docs.where("doc_id IS NOT NULL AND length(text) >= 2 * " + str(MIN_WORDS) + " - 1")
                .select("doc_id", F.inline(text_suffixes("text"))))
    suffixes = stored(suffixes, "suffixes")

    def in_several(rows: DataFrame, *key: str) -> DataFrame:
        found = rows.groupBy(*key).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        return stored(found.where("first_id < last_id").drop("last_id"), "shared")

    kept = suffixes.join(in_several(suffixes, "lead").select("lead"), "lead")
    passages = stored(kept.select("doc_id", "lead", "places", F.posexplode(unpacked("passages")).alias("offset", "passage")), "passages")
    repeated = passages.join(in_several(passages, "lead", "passage"), ["lead", "passage"])
    again = F.col("doc_id") > F.col("first_id")
    row = F.struct("places", "offset")
    lists = repeated.groupBy("doc_id").agg(
        F.collect_list(row).alias("x"), F.collect_list(F.when(again, row)).alias("y"))
    return lists.select("doc_id", joined_spans("x.places", "x.offset").alias("spans"),
                        joined_spans("y.places", "y.offset").alias("later"))


@F.arrow_udf(StringType())
def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the words in their spans and the blanks after them."""
    left = []
    for value, gaps in zip(texts, spans):
        text = value.as_py()
        places = gaps.as_py()
        if places:
            starts = [m.start() for m in re.finditer(r"\S+", text)] + [len(text)]
            keep, at = [], 0
            for gap in places:
                keep.append(text[at:starts[gap["start"]]])
                at = starts[gap["end"]]
            text = "".join([*keep, text[at:]])
        left.append(text)
    return pa.array(left, pa.string())


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage left only in the document of smallest doc_id that has it.

    Documents of which nothing but blanks is left go; all others stay, with the rest of their text.
    """
    spans = stored(repeated_passages(docs).where("size(later) > 0").select(F.col("doc_id").alias("_cut_id"), F.col("later").alias("_cut")), "later")
    joined = docs.join(spans, F.col("doc_id") == F.col("_cut_id"), "left")
    changed = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(cut("text", F.coalesce("_cut", F.array())))
    return (joined.withColumn("text", changed).where("_cut IS NULL OR text RLIKE '[^\\\\s]'")
            .select(*docs.columns))


def document_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document with a passage of 50 words or more that another document has too."""
    return repeated_passages(read(spark, base, "documents"))
