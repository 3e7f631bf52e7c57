"""Near-duplicate review texts by MinHash with banding (locality-sensitive hashing).

Texts become sets of word 3-shingles (64-bit hashes). ``bands * rows`` MinHash
values are computed per set with numpy (``functions.minhash``); two texts become a
candidate pair when all ``rows`` values of some band agree. With 20 bands of
5 rows a pair of Jaccard similarity 0.8 is found with probability 0.9996 and
one of 0.5 with 0.47; every candidate's similarity is then computed exactly
from the shingle sets, so reported similarities are exact and only pairs at
or above the threshold are returned.

Identical shingle sets are collapsed to one representative before pairing,
so a text copied many times costs one signature, and its copies are paired
directly by their shared set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.minhash import shingles_udf, signature_udf
from reviewflow.functions.text import norm_text, word_count
from reviewflow.session import stored


def shingle_sets(docs: DataFrame, text_col: str, id_col: str, k: int = 3, min_words: int = 30) -> DataFrame:
    """(id, sh) with sh the sorted distinct hashes of the text's k-word shingles; texts under ``min_words`` dropped."""
    n = docs.select(F.col(id_col).alias("id"), norm_text(F.col(text_col)).alias("t"))
    n = n.filter(word_count(F.col("t")) >= min_words)
    return n.select("id", shingles_udf(k)(F.col("t")).alias("sh"))


def near_duplicates(docs: DataFrame, text_col: str = "review_text", id_col: str = "review_id",
                    threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs (id_a < id_b) of texts whose shingle-set Jaccard similarity is at least ``threshold``."""
    sets = shingle_sets(docs, text_col, id_col)
    # Stored, as the texts would be split and hashed again for each of the joins below.
    sets = stored(sets.withColumn("set_key", F.xxhash64(F.col("sh"))), "shingle-sets")
    # One representative per distinct shingle set.
    reps = sets.groupBy("set_key").agg(F.first("sh").alias("sh"), F.size(F.first("sh")).alias("n"))
    sig = reps.withColumn("sig", signature_udf(bands * rows)(F.col("sh")))
    banded = sig.select("set_key", F.posexplode(F.array(*[
        F.xxhash64(F.slice(F.col("sig"), b * rows + 1, rows)) for b in range(bands)])).alias("band", "bucket"))
    a, b = banded.alias("a"), banded.alias("b")
    cand = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.set_key") < F.col("b.set_key")))
             .select(F.col("a.set_key").alias("ka"), F.col("b.set_key").alias("kb")).distinct())
    ra = reps.select(F.col("set_key").alias("ka"), F.col("sh").alias("sa"), F.col("n").alias("na"))
    rb = reps.select(F.col("set_key").alias("kb"), F.col("sh").alias("sb"), F.col("n").alias("nb"))
    c = cand.join(ra, "ka").join(rb, "kb")
    # Jaccard >= t needs min(|A|,|B|) >= t * max(|A|,|B|); cheap filter before the set algebra.
    c = c.filter(F.least("na", "nb") >= threshold * F.greatest("na", "nb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    sim = inter / (F.col("na") + F.col("nb") - inter)
    set_pairs = c.select("ka", "kb", sim.alias("similarity")).filter(F.col("similarity") >= threshold)
    # Expand set pairs to review pairs, plus pairs of reviews sharing one set (similarity 1).
    members = sets.select("set_key", "id")
    ma, mb = members.alias("ma"), members.alias("mb")
    cross = (set_pairs.join(ma, F.col("ka") == F.col("ma.set_key")).join(mb, F.col("kb") == F.col("mb.set_key"))
             .select(F.least("ma.id", "mb.id").alias("review_id_a"), F.greatest("ma.id", "mb.id").alias("review_id_b"),
                     "similarity"))
    same = (ma.join(mb, (F.col("ma.set_key") == F.col("mb.set_key")) & (F.col("ma.id") < F.col("mb.id")))
              .select(F.col("ma.id").alias("review_id_a"), F.col("mb.id").alias("review_id_b"),
                      F.lit(1.0).alias("similarity")))
    return cross.unionByName(same)
