"""Near-duplicate texts by Order MinHash, verified by banded alignment.

A text is a sequence of five-word shingles, each labelled with how often it has
occurred before. One sketch takes the shingles that are smallest under a random order
and keeps them in text order, so texts agree in a sketch if they share those shingles
in the same order. Texts that agree in any sketch are candidates.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType

from reviewflow.llm.components import components
from reviewflow.llm.tables import joined_groups, read, stored
from reviewflow.llm.word_hashes import MULTIPLIER, hashed_texts, mixed, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair of similarity 0.8 shares about 0.4 of its sketches: one in 4,000 pairs shares none of 16.
SKETCHES = 16
DRAWN = 4
BLOCK = 1 << 16
# Texts of a large bucket are dealt into parts of about this size.
PART_TEXTS = 512
# Shared shingles are counted for so many different ones at a time.
COLUMNS = 1 << 13


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Distinct values for the shingles of a text, in text order; equal shingles differ by their
    occurrence number. A text of under five words is one shingle."""
    shingles = windows(words, min(SHINGLE_WORDS, len(words))) if len(words) else words
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(ranked) else np.empty(0, bool)
    if new.all():
        return shingles
    place = np.arange(len(ranked))
    occurrence = np.empty(len(ranked), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mixed(shingles + occurrence * MULTIPLIER)


def sketches(shingles: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes, each of the ``DRAWN`` smallest shingles under its own order, in text order."""
    seeds = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * MULTIPLIER)[:, None]
    best, at = np.empty((SKETCHES, 0), np.uint64), np.empty((SKETCHES, 0), np.int64)
    for start in range(0, len(shingles), BLOCK):
        part = shingles[None, start:start + BLOCK]
        ranks = (part ^ seeds) * MULTIPLIER
        ranks ^= ranks >> np.uint64(32)
        places = np.broadcast_to(np.arange(start, start + part.shape[1]), ranks.shape)
        best, at = np.concatenate((best, ranks), 1), np.concatenate((at, places), 1)
        if best.shape[1] > DRAWN:
            least = np.argpartition(best, DRAWN - 1, axis=1)[:, :DRAWN]
            best, at = np.take_along_axis(best, least, 1), np.take_along_axis(at, least, 1)
    drawn = shingles[np.sort(at, axis=1)]
    total = seeds[:, 0].copy()
    for i in range(drawn.shape[1]):
        total = mixed(total * MULTIPLIER + drawn[:, i])
    return total


@F.arrow_udf(ArrayType(LongType()))
def text_sketches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        found = [sketches(labelled_shingles(words)).view(np.int64) if len(words) else None
                 for words in hashed_texts(column, lower=True)]
        yield pa.array(found, pa.list_(pa.int64()))


@F.arrow_udf(BinaryType())
def text_shingles(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The labelled shingles of a text as 32-bit values, in text order."""
    for column in columns:
        yield pa.array([labelled_shingles(words).astype(np.uint32).tobytes()
                        for words in hashed_texts(column, lower=True)], pa.binary())


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles that the best alignment of two texts pairs, as a share of all shingles of both.

    Shingles are distinct, so the alignment is the longest run of common shingles that
    rises in both texts. Pairs outside the band are left out: at ``SIMILARITY``
    no alignment can shift further than the number of unpaired shingles it allows.
    """
    band = (len(a) + len(b)) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if (j[1:] > j[:-1]).all():
        paired = len(j)
    else:
        ends: list[int] = []
        for x in j.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        paired = len(ends)
    return paired / max(1, len(a) + len(b) - paired)


@F.arrow_udf(DoubleType())
def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([aligned_similarity(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32))
                     for x, y in zip(a, b)], pa.float64())


def with_shingles(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the shingles sa and sb of both; ``shingles`` has (doc_id, shingles)."""
    left = shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    return pairs.join(right, "b").join(left, "a")


@F.arrow_udf(ArrayType(IntegerType()))
def shingle_values(packed: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(x.as_py(), np.int32) for x in packed], pa.list_(pa.int32()))


def own_shingles(shingles: DataFrame) -> DataFrame:
    """(doc_id, own): how many shingles of a text no other text has, where there are any."""
    each = shingles.select("doc_id", F.explode(shingle_values("shingles")).alias("shingle"))
    alone = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
    return alone.groupBy("doc_id").agg(F.count("*").alias("own"))


def bucket_links(table: pa.Table) -> pa.Table:
    """(a, b): components that similar texts link, of one part of a bucket (x, y).

    The shingles that texts have in common are counted for all pairs at once. Only pairs of
    different components that share enough are aligned, and none that links found here
    already join.
    """
    table = table.combine_chunks()
    x, y = table["x"][0].as_py(), table["y"][0].as_py()
    part, component = table["part"].to_numpy(), table["component"].to_numpy()
    texts = [np.frombuffer(value.as_py(), np.uint32) for value in table["shingles"]]
    size = np.array(list(map(len, texts)))
    left, right = np.flatnonzero(part == x), np.flatnonzero(part == y)
    owner = np.repeat(np.arange(len(texts)), size)
    _, column, met = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    several = met > 1
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(several.sum()), COLUMNS):
        some = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        has = np.zeros((len(texts), COLUMNS), np.float32)
        has[owner[some], column[some] - start] = 1
        common += has[left] @ has[right].T
    enough = common * (1 + SIMILARITY) >= SIMILARITY * (size[left][:, None] + size[right]) - 1e-3
    enough &= component[left][:, None] != component[right]
    joined: dict[int, int] = {}

    def root(node: int) -> int:
        while node in joined:
            node = joined[node]
        return node

    links = []
    for i, j in zip(*(found.tolist() for found in np.nonzero(enough))):
        a, b = sorted((root(int(component[left[i]])), root(int(component[right[j]]))))
        if a != b and aligned_similarity(texts[left[i]], texts[right[j]]) >= SIMILARITY:
            joined[b] = a
            links.append((a, b))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def linked(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, component) of texts linked by similarity; ``entries`` has (bucket, doc_id).

    First every text of a bucket is compared with the bucket's first, its hub, so large
    groups of copies cost one comparison a text. Where that leaves a bucket with several
    components, all its pairs of texts of different components are compared, within tasks
    that return links alone. A large bucket is dealt into parts, and each pair of parts is a
    task of its own. No link between texts of a bucket is lost.

    Texts that share too few shingles with any other text are left out of the second step.
    """
    several = entries.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    met = entries.join(several.select("bucket", "hub"), "bucket").where("doc_id > hub")
    met = stored(met.groupBy(F.col("hub").alias("a"), F.col("doc_id").alias("b")).agg(F.collect_list("bucket").alias("buckets")), "met")
    # Spark knows the size of a stored table, so a small one spares the texts a shuffle.
    compared = stored(met.select("a").union(met.select("b")).distinct().toDF("doc_id"), "compared")
    shingles = texts.join(compared, "doc_id").select("doc_id", text_shingles("text").alias("shingles"))
    shingles = stored(shingles.withColumn("size", F.expr("octet_length(shingles) div 4")), "shingles")
    near = with_shingles(met, shingles).where(similarity("sa", "sb") >= SIMILARITY).select("a", "b")
    groups = components(near).toDF("doc_id", "component")
    buckets = met.groupBy(F.col("b").alias("doc_id")).agg(F.flatten(F.collect_list("buckets")).alias("buckets"))
    # One row a text, with its component and the buckets in which it is not the hub.
    named = stored(compared.join(groups, "doc_id", "left").join(buckets, "doc_id", "left")
                   .withColumn("component", F.coalesce("component", "doc_id")), "named")
    mixed_up = (named.select("doc_id", "component", F.explode("buckets").alias("bucket")).groupBy("bucket")
                .agg(F.min("component").alias("c"), F.max("component").alias("d"), F.count("*").alias("n")).where("c < d"))
    places = (named.select("doc_id", F.explode("buckets").alias("bucket")).join(mixed_up, "bucket").groupBy("doc_id")
              .agg(F.collect_list(F.struct("bucket", F.ceil(F.col("n") / PART_TEXTS).alias("parts"))).alias("places")))
    places = stored(places, "places")
    open_texts = shingles.join(places, "doc_id")
    linkable = (open_texts.join(own_shingles(open_texts), "doc_id", "left")
                .where(f"size - coalesce(own, 0) >= {SIMILARITY} * size").join(named.select("doc_id", "component"), "doc_id"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    dealt = (linkable.select("doc_id", "component", "shingles", F.inline("places"))
             .select("*", F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part"), other)
             .select("bucket", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "part", "component", "shingles"))
    links = stored(dealt.groupBy("bucket", "x", "y").applyInArrow(bucket_links, "a long, b long").distinct(), "links")
    merged = components(links).toDF("component", "joined")
    return (named.join(merged, "component", "left")
            .select(F.col("doc_id").alias("node"), F.coalesce("joined", "component").alias("component")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_copies) for every row of ``docs``: texts linked by near-duplicate pairs share
    the class of their smallest doc_id; n_copies counts the documents with exactly this text.

    Equal texts are grouped first, by digest, and only their first document is compared.
    Null and wordless texts resemble nothing: each is its own class. A null doc_id gets a null class.
    """
    keyed = docs.select("doc_id", F.when(F.col("text").rlike(r"\S"), F.unhex(F.md5("text"))).alias("digest"))
    keyed = stored(keyed, "digests")
    exact = keyed.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
    exact = stored(exact, "exact")
    firsts = stored(exact.select(F.col("first_id").alias("doc_id")), "firsts")
    # Sketches are smaller than texts, so copies go after sketching, one row a text.
    sketched = docs.where("doc_id IS NOT NULL").select("doc_id", text_sketches("text").alias("s")).where("s IS NOT NULL")
    sketched = stored(sketched, "sketches").join(firsts, "doc_id", "left_semi")
    entries = stored(sketched.select("doc_id", F.explode("s").alias("bucket")).distinct(), "entries")
    groups = linked(entries, docs.select("doc_id", "text"))
    classes = stored(exact.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
                     .select("digest", "n_copies", F.coalesce("component", "first_id").alias("class_id")), "classes")
    named = joined_groups(keyed.where("doc_id IS NOT NULL AND digest IS NOT NULL"), classes, "digest", "n_copies")
    alone = keyed.where("doc_id IS NULL OR digest IS NULL").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("n_copies"))
    return named.select("doc_id", "class_id", "n_copies").unionByName(alone)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates: the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    ids = stored(near_duplicate_classes(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min("class_id").alias("class_id")), "classes")
    gone = stored(ids.where("doc_id != class_id").select("doc_id"), "gone")
    repeated = stored(ids.where("n > 1").select("doc_id"), "repeated")
    left = docs.join(gone, "doc_id", "left_anti")
    return (left.join(repeated, "doc_id", "left_anti")
            .unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
            .select(*docs.columns))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicate_classes(read(spark, base, "documents"))
