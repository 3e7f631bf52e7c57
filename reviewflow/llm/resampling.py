"""Draw the documents most like a target corpus by importance weights with random noise.

Runs of one to three words fall into hashed buckets. The log of how much likelier a bucket
is in the target than in the raw corpus is its gain, and a text weighs the sum of its
gains. Gumbel noise makes the highest scores a random draw by weight. Ranks come from
sorting by regular sampling: sorted runs give evenly spaced splitters, rows between two
splitters are merged in one place, and counts of the segments before give exact ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.tables import read, stored

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
PIECE_BYTES = 1 << 20
SEGMENT_ROWS = 50_000
MOST_SEGMENTS = 2_000
SAMPLES_PER_SEGMENT = 20
# Letters A to Z become small, all other ASCII bytes but digits and small letters become blanks.
FOLD = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of all runs of 1 to 3 words of a UTF-8 text, piece by piece.

    The checksum of a run continues that of the run without its last word.
    """
    data, start, last = text.translate(FOLD), 0, []
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        words = last + data[start:end].split()
        later = [b" " + word for word in words[1:]]
        ones = list(map(crc32, words))
        twos = list(map(crc32, later, ones))
        threes = list(map(crc32, later[1:], twos))
        seen = len(last)
        runs = ones[seen:] + twos[max(0, seen - 1):] + threes[max(0, seen - 2):]
        yield len(ones) - seen, np.array(runs, np.int64) % BUCKETS
        start, last = end, words[-2:]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in features(text.as_py()):
                    found += np.bincount(buckets, minlength=BUCKETS)
        met = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(found[met])], ["bucket", "n"])

    known = texts.where("text IS NOT NULL").select(F.encode("text", "UTF-8").alias("text"))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in known.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and raw corpus, rounded down."""
    every_raw, every_target = int(raw.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * every_raw / ((s + 1) * every_target)))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row of ``docs``."""
    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = np.zeros((len(column), 3), np.int64)
            for row, text in zip(rows, column):
                for n_words, buckets in features(text.as_py()):
                    row += n_words, len(buckets), gains[buckets].sum()
            yield pa.StructArray.from_arrays(list(map(pa.array, rows.T)), ["n_words", "n_features", "weight"])

    found = docs.select("doc_id", weigh(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("w")).select("doc_id", "w.*")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / float(1 << 32))))
    return found.withColumn("score", F.col("weight") + noise)


def splitters(rows: DataFrame, n_rows: int, segments: int) -> list[tuple[int, int]]:
    """Ends of about ``segments`` equal parts of ``rows`` (below, doc_id) in order, from regular samples of sorted runs."""
    every = max(1, n_rows // (segments * SAMPLES_PER_SEGMENT))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs start sampling at different places, so that short runs are not passed over.
        skip = int(TaskContext.get().partitionId() * 0.6180339887 % 1 * every)
        for batch in batches:
            yield batch.take(pa.array(np.arange(skip, batch.num_rows, every)))
            skip = (skip - batch.num_rows) % every if batch.num_rows > skip else skip - batch.num_rows

    runs = rows.select("below", "doc_id").sortWithinPartitions("below", "doc_id")
    samples = sorted(map(tuple, runs.mapInArrow(sample, "below long, doc_id long").collect()))
    return [samples[len(samples) * i // segments] for i in range(1, segments)] if samples else []


def ranked(rows: DataFrame, most: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``rows`` with ``rank``: 1 to ``most`` from the highest score down, equal scores by doc_id, null for the rest.

    Only segments that hold ranks up to ``most`` are exchanged.
    """
    rows = rows.withColumn("below", -F.col("score"))
    n_rows = rows.count()
    ends = splitters(rows, n_rows, min(MOST_SEGMENTS, n_rows // segment_rows + 1))

    @F.arrow_udf("int")
    def segment(below: pa.Array, doc_id: pa.Array) -> pa.Array:
        return pa.array([bisect_left(ends, pair) for pair in zip(below.to_pylist(), doc_id.to_pylist())], pa.int32())

    placed = stored(rows.withColumn("segment", segment("below", "doc_id")), "segments")
    before, starts = 0, []
    for number, n in sorted(placed.groupBy("segment").count().collect()):
        starts.append((number, before))
        before += n
    offsets = F.create_map(*(F.lit(value) for pair in starts for value in pair)) if starts else F.lit(None)
    last = max((number for number, start in starts if start < most), default=-1)
    place = F.expr("row_number() OVER (PARTITION BY segment ORDER BY below, doc_id)")
    drawn = placed.where(F.col("segment") <= last).withColumn("rank", place + (offsets[F.col("segment")] if starts else 0))
    rest = placed.where(F.col("segment") > last).withColumn("rank", F.lit(None).cast("long"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")).cast("long"))
    return drawn.unionByName(rest).drop("below", "segment")


def resampled(docs: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs`` (doc_id, text).

    Of the documents with ``LEAST_WORDS`` words or more, ``DRAWN_PERCENT`` are drawn:
    those with the highest scores; the others have no rank. ``target`` (text) is the corpus
    to resemble. Null and wordless texts have no features and weight 0. A document without
    a doc_id has no score and is not drawn. Reruns agree.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(weighted(docs, gains), "weights")
    fit = f"n_words >= {LEAST_WORDS} AND doc_id IS NOT NULL"
    chosen = ranked(scored.where(fit), scored.where(fit).count() * DRAWN_PERCENT // 100)
    others = scored.where(f"NOT ({fit})").withColumn("rank", F.lit(None).cast("long"))
    return chosen.unionByName(others).drop("n_words")


def document_resampling(spark: SparkSession, base: str) -> DataFrame:
    """Importance weight, score and rank of every document, with the benchmark texts as target."""
    return resampled(read(spark, base, "documents"), read(spark, base, "benchmark"))
