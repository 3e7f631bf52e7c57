"""Links between reviewers, products and texts: connected groups and dense cores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.text import norm_text, word_count
from reviewflow.session import fresh_dir, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Every step links each node's neighbours to the smallest node among them, first the
    larger neighbours and then the smaller, until nothing changes. Only minima are gathered
    per node, so a node with many links needs no large group. Steps grow with the logarithm
    of the longest chain. Null ends and loops are ignored.
    """
    def state(df: DataFrame) -> tuple:
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while (after := state(now)) != before:
        before = after
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        now = stored(larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(least.select("a", "m")).where("a > b").distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())


def copied_text_groups(reviews: DataFrame, least_words: int = 5) -> DataFrame:
    """Reviewers linked by posting the same normalised text, directly or through others.

    (reviewer_id, group_id, n_reviewers, n_texts) for every linked reviewer; group_id is the
    smallest reviewer_id of the group, n_texts the texts that several of its reviewers used.
    Each reviewer of a text is linked to the smallest one only, so a text with thousands of
    reviewers costs one link each. Texts of fewer than ``least_words`` words don't count.
    """
    texts = reviews.where("reviewer_id IS NOT NULL").select("reviewer_id", norm_text(F.col("review_text")).alias("text"))
    texts = texts.where(word_count(F.col("text")) >= least_words)
    posts = stored(texts.select("reviewer_id", F.unhex(F.sha2("text", 256)).alias("text")).distinct(), "posts")
    shared = stored(posts.groupBy("text").agg(F.min("reviewer_id").alias("first"), F.max("reviewer_id").alias("last"))
                    .where("first < last").select("text", "first"), "shared-texts")
    links = posts.join(shared, "text").select(F.col("reviewer_id").alias("a"), F.col("first").alias("b"))
    groups = stored(connected_components(links), "groups")
    texts_of = (shared.join(groups, shared["first"] == groups["node"]).groupBy("component").agg(F.count("*").alias("n_texts")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("n_reviewers")).join(texts_of, "component")
    return groups.join(sizes, "component").select(
        F.col("node").alias("reviewer_id"), F.col("component").alias("group_id"), "n_reviewers", "n_texts")


def dense_core(reviews: DataFrame, least: int = 5) -> DataFrame:
    """The largest set of ``reviews`` in which every reviewer and every product has ``least`` reviews or more.

    Returns its rows with ``reviewer_reviews`` and ``product_reviews``, the counts within
    the set. Reviewers and products below the limit leave, which lowers the counts of the
    others, until nobody leaves. Each round handles only the links of those that just
    left; counts of the others are not computed anew. Rows without either id are left out.
    """
    spark = reviews.sparkSession
    reviews = stored(reviews.where("reviewer_id IS NOT NULL AND product_id IS NOT NULL"), "reviews")
    pairs = reviews.groupBy("reviewer_id", "product_id").agg(F.count("*").alias("n"))
    # Reviewers and products are nodes of one graph, told apart by the first letter.
    reviewer, product = F.concat(F.lit("r"), F.col("reviewer_id")), F.concat(F.lit("p"), F.col("product_id"))
    pairs = stored(pairs.select(reviewer.alias("a"), product.alias("b"), "n"), "pairs")
    links = stored(pairs.union(pairs.select("b", "a", "n")).toDF("node", "other", "n"), "links")
    counts = stored(links.groupBy("node").agg(F.sum("n").alias("n")), "counts")
    left_dir, lost_dir = fresh_dir(spark, "left"), fresh_dir(spark, "lost")

    def added(rows: DataFrame, folder: str, step: int) -> DataFrame:
        """``rows`` stored as one step of ``folder``."""
        rows.write.parquet(f"{folder}/step={step}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/step={step}")

    def every_step(folder: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(folder).drop("step")

    step = 0
    leaving = added(counts.where(F.col("n") < least).select("node"), left_dir, step)
    added(counts.select("node", "n").limit(0), lost_dir, step)
    while not leaving.isEmpty():
        step += 1
        gone = leaving.select(F.col("node").alias("other"))
        touched = added(links.join(gone, "other").groupBy("node").agg(F.sum("n").alias("n")), lost_dir, step)
        lost = every_step(lost_dir, "node string, n bigint").join(touched.select("node"), "node", "left_semi")
        lost = lost.groupBy("node").agg(F.sum("n").alias("lost"))
        low = counts.join(lost, "node").where(F.col("n") - F.col("lost") < least).select("node")
        leaving = added(low.join(every_step(left_dir, "node string"), "node", "left_anti"), left_dir, step)
    lost = every_step(lost_dir, "node string, n bigint").groupBy("node").agg(F.sum("n").alias("lost"))
    staying = (counts.join(every_step(left_dir, "node string"), "node", "left_anti").join(lost, "node", "left")
               .select("node", (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n")))
    staying = stored(staying, "staying")

    def counted(kind: str, column: str, name: str) -> DataFrame:
        return staying.where(F.col("node").startswith(kind)).select(F.substr("node", F.lit(2)).alias(column), F.col("n").alias(name))

    return (reviews.join(counted("r", "reviewer_id", "reviewer_reviews"), "reviewer_id")
            .join(counted("p", "product_id", "product_reviews"), "product_id"))
