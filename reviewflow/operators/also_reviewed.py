"""Products with many reviewers in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.operators.ranking import global_rank, top_k_per_group
from reviewflow.session import stored

LEAST_SIMILARITY = 0.1
LEAST_COMMON = 2
PARTNERS = 5
# Keeps rounding from raising a bound that a pair meets exactly.
SLACK = 1e-9
# Products of up to this many reviewers are compared by couples of reviewers.
FEW = 40


def also_reviewed(reviews: DataFrame, most: int = PARTNERS, least_similarity: float = LEAST_SIMILARITY,
                  least_common: int = LEAST_COMMON) -> DataFrame:
    """(product_id, rank, also_product_id, n_common, similarity): the ``most`` products most like each product.

    Similarity is the share of reviewers in common among all reviewers of both products.
    Repeated reviews count once; rows without either id are left out. Products of few
    reviewers are found by two reviewers in common, not by one, since most of those that
    share a single busy reviewer share no other; ``_with_many`` finds the partners of the others.
    """
    pairs = stored(reviews.where("product_id IS NOT NULL AND reviewer_id IS NOT NULL").select("product_id", "reviewer_id").distinct(), "pairs")
    # Numbered in the order of their ids, so that numbers can stand for ids until the end.
    sizes = stored(global_rank(pairs.groupBy("product_id").agg(F.count("*").alias("n")), [F.col("product_id")], "product"), "sizes")
    activity = pairs.groupBy("reviewer_id").agg(F.count("*").alias("products")).where("products > 1")
    activity = stored(activity.withColumn("reviewer", F.monotonically_increasing_id()), "activity")
    busy = stored(pairs.join(activity, "reviewer_id").join(sizes, "product_id").where(F.col("n") >= least_common)
                  .select("product", "n", "reviewer", "products"), "busy")

    few = FEW if least_common >= 2 else 0
    common = _of_few(busy.where(F.col("n") <= few), least_similarity).union(_with_many(busy, few, least_similarity, least_common))
    similarity = F.col("n_common") / (F.col("smaller_n") + F.col("larger_n") - F.col("n_common"))
    common = common.withColumn("similarity", similarity)
    common = stored(common.where((F.col("n_common") >= least_common) & (F.col("similarity") >= least_similarity)), "common")
    both = common.select(F.col("smaller").alias("product"), F.col("larger").alias("also"), "n_common", "similarity").union(
        common.select("larger", "smaller", "n_common", "similarity"))
    top = top_k_per_group(both, ["product"], [F.col("similarity").desc(), F.col("also").asc()], most, salt_on=["also"])
    names = sizes.select("product", "product_id")
    return top.join(names, "product").join(names.toDF("also", "also_product_id"), "also").select(
        "product_id", "rank", "also_product_id", "n_common", "similarity")


def _meet(some: DataFrame, others: DataFrame, on: list[str], least_similarity: float) -> DataFrame:
    """Rows of two products that agree in ``on``, the one with fewer reviewers from ``some``."""
    met = some.withColumnsRenamed({"product": "smaller", "n": "smaller_n"}).join(
        others.withColumnsRenamed({"product": "larger", "n": "larger_n"}), on)
    return met.where((F.struct("smaller_n", "smaller") < F.struct("larger_n", "larger"))
                     & (F.col("smaller_n") >= F.col("larger_n") * least_similarity - SLACK))


def _of_few(busy: DataFrame, least_similarity: float) -> DataFrame:
    """Reviewers in common of products that share two or more.

    Products that share m reviewers meet in m * (m - 1) / 2 couples, which gives m.
    """
    reviewers = busy.groupBy("product", "n").agg(F.sort_array(F.collect_list("reviewer")).alias("reviewers"))
    couples = reviewers.select("product", "n", "reviewers", F.posexplode("reviewers").alias("place", "one")).select(
        "product", "n", "one", F.explode(F.slice("reviewers", F.col("place") + 2, F.size("reviewers"))).alias("two"))
    met = _meet(couples, couples, ["one", "two"], least_similarity).groupBy("smaller", "larger", "smaller_n", "larger_n").agg(F.count("*").alias("met"))
    n_common = F.round((1 + F.sqrt(1 + 8 * F.col("met"))) / 2).cast("bigint").alias("n_common")
    return met.select("smaller", "larger", "smaller_n", "larger_n", n_common)


def _with_many(busy: DataFrame, few: int, least_similarity: float, least_common: int) -> DataFrame:
    """Reviewers in common of pairs whose larger product has more than ``few`` reviewers.

    A product of n reviewers must share at least k = max(``least_common``, ``least_similarity`` * n)
    of them with a partner, so one of those in common is not among its k - 1 busiest. Only the
    others bring products together, which keeps reviewers of very many products out of that join.
    It misses at most k - 1 reviewers in common; pairs that can still be similar are counted over all.
    """
    # One row per product and number of products reviewed: few rows, however many reviewers there are.
    levels = busy.groupBy("product", "n", "products").agg(F.count("*").alias("reviewers"))
    as_busy = F.sum("reviewers").over(Window.partitionBy("product").orderBy(F.col("products").desc()))
    needed = F.greatest(F.lit(least_common), F.ceil(F.greatest(F.col("n"), F.lit(few + 1)) * least_similarity - SLACK))
    kept = levels.withColumn("needed", needed).withColumn("as_busy", as_busy).where("as_busy >= needed")
    links = stored(busy.join(kept.select("product", "products", "needed"), ["product", "products"]).select("reviewer", "product", "n", "needed"), "links")

    larger = links.where(F.col("n") > few).withColumnRenamed("needed", "larger_needed")
    met = _meet(links, larger, ["reviewer"], least_similarity).groupBy("smaller", "larger", "smaller_n", "larger_n").agg(
        F.count("*").alias("met"), F.max(F.greatest("needed", "larger_needed")).alias("needed"))
    enough = (F.col("smaller_n") + F.col("larger_n")) * (least_similarity / (1 + least_similarity)) - SLACK
    met = stored(met.where(F.col("met") + F.col("needed") - 1 >= enough).drop("met", "needed"), "met")
    return (met.join(busy.select(F.col("product").alias("smaller"), "reviewer"), "smaller")
            .join(busy.select(F.col("product").alias("larger"), "reviewer"), ["larger", "reviewer"])
            .groupBy("smaller", "larger", "smaller_n", "larger_n").agg(F.count("*").alias("n_common")))
