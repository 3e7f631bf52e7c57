"""Mix sources to target weights by pivotal rounding of fractional copy numbers.

A source's target is a multiple of its size, so each of its texts should appear a
fractional number of times. Pairs of texts move words between their fractions, at
random, until one of the two is whole; sums of words stay exact. Texts are paired in
small blocks, long ones first, so that what stays open is short. The one fraction that a block leaves goes on to the next level, and so on
up a tree to a single fraction a source. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.tables import broadcast_if_small, read, stored, words

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 256

# One step of the fold over a block: x meets the fraction that is still open. `up` words may
# go from x to the open text, `down` words the other way; chances keep both expectations.
FOLD = """
aggregate(rows, named_struct('open', CAST(NULL AS struct<size:bigint,doc_id:bigint,share:double>),
                             'done', CAST(array() AS array<struct<size:bigint,doc_id:bigint,share:double>>)),
  (a, x) -> CASE WHEN a.open IS NULL THEN named_struct('open', x, 'done', a.done) ELSE
    aggregate(array(named_struct(
        'up', least((1 - a.open.share) * a.open.size, x.share * x.size),
        'down', least(a.open.share * a.open.size, (1 - x.share) * x.size),
        'chance', pmod(xxhash64(a.open.doc_id, x.doc_id, {level}), 1000003) / 1000003D)), a,
      (b, m) -> aggregate(array(IF(m.chance * (m.up + m.down) < m.down, m.up, -m.down)), b,
        (c, moved) -> aggregate(array(named_struct(
            'p', round(a.open.share + moved / a.open.size, 12), 'q', round(x.share - moved / x.size, 12))), c,
          (d, n) -> named_struct(
            'open', CASE WHEN n.p > 0 AND n.p < 1 THEN named_struct('size', a.open.size, 'doc_id', a.open.doc_id, 'share', n.p)
                         WHEN n.q > 0 AND n.q < 1 THEN named_struct('size', x.size, 'doc_id', x.doc_id, 'share', n.q) END,
            'done', concat(a.done,
              IF(n.p > 0 AND n.p < 1, array(), array(named_struct('size', a.open.size, 'doc_id', a.open.doc_id, 'share', n.p))),
              IF(n.q > 0 AND n.q < 1, array(), array(named_struct('size', x.size, 'doc_id', x.doc_id, 'share', n.q)))))))) END)
"""


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, n_docs, target): words to take from each source.

    Sources in code-point order, null last, weigh ``WEIGHTS`` in turn and share
    ``TOTAL_SHARE`` of all words. No target exceeds ``MOST_COPIES`` times its source; what
    is over is shared among the others by weight. The table has one row a source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    order = F.expr("row_number() OVER (ORDER BY source NULLS LAST) - 1")
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), F.pmod(order, F.lit(len(WEIGHTS))))
    sources = stored(by_source.withColumn("weight", weight), "sources")
    limit, total = MOST_COPIES * F.col("source_size"), None
    level, full = 0.0, None
    while True:
        capped = level * F.col("weight") >= limit if full is not None else F.lit(False)
        at = sources.agg(F.sum("source_size").alias("all"), F.count(F.when(capped, 1)).alias("full"),
                         F.sum(F.when(capped, limit).otherwise(0)).alias("given"),
                         F.sum(F.when(~capped, F.col("weight"))).alias("free")).first()
        if at["full"] == full or not at["free"]:
            break
        full, level = at["full"], (TOTAL_SHARE * at["all"] - at["given"]) / at["free"]
    return sources.select("source", "source_size", "n_docs",
                          F.least(level * F.col("weight"), limit.cast("double")).alias("target"))


def mixed(docs: DataFrame) -> DataFrame:
    """(source, doc_id, size, source_size, target, copies, taken) for every row of ``docs``.

    size counts the words of a text (0 for a null text), copies is how often the mix has
    it and taken = copies * size. A source's taken words miss its target by less than one
    text. The same rows give the same mix, however they are stored.
    """
    sizes = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    targets = source_targets(sizes).withColumnRenamed("source", "_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("whole", F.floor(F.round(ratio, 12)))
            .withColumn("share", F.when(F.col("size") > 0, F.round(ratio - F.col("whole"), 12)).otherwise(0.0))
            .withColumn("blocks", F.ceil(F.col("n_docs") / BLOCK_ROWS)))
    of_source = ["source", "source_size", "target", "whole", "blocks"]
    rows = rows.select(*of_source, "doc_id", "size", "share")
    done, level = rows.where("share = 0").drop("blocks"), 0
    rows = rows.where("share > 0")
    while True:
        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.col("blocks"))
        folded = (rows.groupBy(*of_source, block.alias("block"))
                  .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "share")), asc=False).alias("rows"))
                  .select(*of_source, F.expr(FOLD.format(level=level)).alias("f")))
        folded = stored(folded, "rounded")
        done = done.unionByName(folded.select(*of_source, F.inline("f.done")).drop("blocks"))
        rows = folded.where("f.open IS NOT NULL").select(*of_source, "f.open.*")
        if not rows.where("blocks > 1").head(1):
            break
        rows, level = rows.withColumn("blocks", F.ceil(F.col("blocks") / BLOCK_ROWS)), level + 1
    drawn = F.pmod(F.xxhash64("doc_id", "size", F.lit("last")), F.lit(1_000_003)) / 1_000_003
    last = rows.withColumn("share", F.when(drawn < F.col("share"), 1.0).otherwise(0.0)).drop("blocks")
    copies = (F.col("whole") + F.col("share")).cast("long")
    return done.unionByName(last).select(
        "source", "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The texts of the mix: ``docs`` with ``copies``, the number of times to repeat each; others go.

    A column ``copies`` of ``docs`` itself is replaced.
    """
    taken = mixed(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("copies"))
    taken = broadcast_if_small(stored(taken, "taken"))
    return docs.drop("copies").join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mixed(read(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")
