"""Review analytics: joins, grouping sets, windows, set logic and text measures.

Every function takes DataFrames and returns a DataFrame; the inputs are the
current (and, where stated, valid) reviews produced by
``reviewflow.operators.reviews``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewflow.functions import jsonfields as J
from reviewflow.functions.text import norm_text, token_times, trim_ws, word_count, word_tokens
from reviewflow.operators.ranking import global_rank, top_k_per_group
from reviewflow.operators.reviews import rating_in_range
from reviewflow.session import stored

# Rating bands: name, lower bound (inclusive), upper bound (exclusive, the last one inclusive).
RATING_BANDS = [("poor", 1.0, 2.0), ("mixed", 2.0, 3.5), ("good", 3.5, 4.5), ("excellent", 4.5, 5.0)]
# Price bands: name, lower bound (inclusive), upper bound (exclusive; None means no upper bound).
PRICE_BANDS = [("0-10", 0.0, 10.0), ("10-25", 10.0, 25.0), ("25-50", 25.0, 50.0),
               ("50-100", 50.0, 100.0), ("100+", 100.0, None)]


# Largest dimension table (rows) broadcast to every task after counting it.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only after counting: a side over ``max_rows`` is left to a shuffle join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def _bands(spark: SparkSession, bands) -> DataFrame:
    rows = [(name, float(lo), None if hi is None else float(hi), i == len(bands) - 1)
            for i, (name, lo, hi) in enumerate(bands)]
    return spark.createDataFrame(rows, "band string, lo double, hi double, is_last boolean")


def review_product_join(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Current valid reviews with their product's brand, price and catalog category (inner join)."""
    p = products.select("product_id", "brand", "price", "main_category")
    j = reviews.join(p, "product_id", "inner")
    return j.select("review_id", "product_id", "rating", "category", "brand", "price", "main_category",
                    F.coalesce(F.col("category") == F.col("main_category"), F.lit(False)).alias("category_matches"))


def product_review_counts(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every catalog product with its number of reviews (0 when none), mean rating and last review.

    Reviews are aggregated per product before the join, so the join sees one
    row per reviewed product and a hot product costs nothing extra.
    """
    per = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"),
                                            F.max("review_time").alias("last_review"))
    j = products.select("product_id", "main_category").join(per, "product_id", "left")
    return j.select("product_id", "main_category", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_reviews"),
                    "avg_rating", "last_review")


def unreviewed_products(products: DataFrame, records: DataFrame) -> DataFrame:
    """Catalog products that no review row names (valid or not)."""
    reviewed = records.select("product_id")
    return (products.join(reviewed, "product_id", "left_anti")
                    .select("product_id", "main_category", "listed_at"))


def orphan_reviews(current: DataFrame, products: DataFrame) -> DataFrame:
    """Current reviews of products missing from the catalog, per product."""
    orphans = current.join(products.select("product_id"), "product_id", "left_anti")
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("reviewer_id").alias("n_reviewers"),
        F.min("review_time").alias("first_review"), F.max("review_time").alias("last_review"))


def rating_band_join(reviews: DataFrame) -> DataFrame:
    """Products per rating band of their mean rating, by a range join against the band table.

    The band table has a fixed, tiny size, so broadcasting it is safe; the
    join is a broadcast nested-loop over per-product aggregates only.
    """
    spark = reviews.sparkSession
    per = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    per = per.withColumn("avg", F.col("s") / F.col("n"))
    bands = _bands(spark, RATING_BANDS)
    cond = (F.col("avg") >= F.col("lo")) & ((F.col("avg") < F.col("hi")) | (F.col("is_last") & (F.col("avg") <= F.col("hi"))))
    placed = per.join(F.broadcast(bands), cond, "inner")
    agg = placed.groupBy("band").agg(F.count(F.lit(1)).alias("n_products"), F.sum("n").alias("n_reviews"),
                                     F.sum("s").alias("s"))
    return (bands.select("band").join(agg, "band", "left")
            .select("band", F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
                    F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
                    (F.col("s") / F.col("n_reviews")).alias("avg_rating")))


def price_band_ratings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Mean rating of reviews per price band of the reviewed product."""
    spark = reviews.sparkSession
    bands = _bands(spark, PRICE_BANDS)
    priced = products.filter(F.col("price").isNotNull()).select("product_id", "price")
    # Place each catalog product in its band first (catalog-sized), then join reviews on product_id.
    cond = (F.col("price") >= F.col("lo")) & (F.col("hi").isNull() | (F.col("price") < F.col("hi")))
    placed = priced.join(F.broadcast(bands), cond, "inner").select("product_id", "band")
    j = reviews.select("product_id", "rating").join(placed, "product_id", "inner")
    return j.groupBy("band").agg(F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("product_id").alias("n_products"),
                                 F.avg("rating").alias("avg_rating"))


def distinct_reviewers_per_category(reviews: DataFrame, min_reviewers: int = 10) -> DataFrame:
    """Distinct reviewers per category, keeping categories with at least ``min_reviewers``."""
    agg = reviews.groupBy("category").agg(F.count_distinct("reviewer_id").alias("n_reviewers"),
                                          F.count(F.lit(1)).alias("n_reviews"))
    return (agg.filter(F.col("n_reviewers") >= min_reviewers)
               .select("category", "n_reviewers", "n_reviews",
                       (F.col("n_reviews") / F.col("n_reviewers")).alias("reviews_per_reviewer")))


def approx_distinct_reviewers_per_category(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per category (relative standard deviation ``rsd``)."""
    return reviews.groupBy("category").agg(
        F.approx_count_distinct("reviewer_id", rsd).cast("bigint").alias("approx_reviewers"),
        F.count(F.lit(1)).alias("n_reviews"))


def rating_rollup(reviews: DataFrame) -> DataFrame:
    """Counts by (category, rating), per category and in total; ``level`` tells the subtotals apart."""
    r = reviews.rollup("category", "rating").agg(F.count(F.lit(1)).alias("n_reviews"),
                                                 F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    r = r.withColumn("level", level)
    # The rolled-up result has one row per (category, rating) pair at most, so one window is cheap.
    total = F.max(F.when(F.col("level") == 2, F.col("n_reviews"))).over(Window.partitionBy())
    return r.select("category", "rating", "level", "n_reviews", (F.col("n_reviews") / total).alias("share"))


def top_products_per_category(reviews: DataFrame, k: int = 3, min_reviews: int = 5) -> DataFrame:
    """Best-rated products within each category among products with at least ``min_reviews``."""
    per = (reviews.groupBy("category", "product_id")
           .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"))
           .filter(F.col("n_reviews") >= min_reviews))
    order = [F.col("avg_rating").desc(), F.col("n_reviews").desc(), F.col("product_id").asc()]
    top = top_k_per_group(per, ["category"], order, k, salt_on=["product_id"])
    return top.select("category", F.col("rank").cast("int"), "product_id", "n_reviews", "avg_rating")


def product_rating_trail_window(reviews: DataFrame, window: int = 5) -> DataFrame:
    """Plain window form of ``product_rating_trail``: one window task per product."""
    w = Window.partitionBy("product_id").orderBy("review_time", "review_id")
    return reviews.select(
        "review_id", "product_id", "review_time", "rating",
        F.row_number().over(w).cast("bigint").alias("seq_no"),
        F.lag("rating").over(w).alias("prev_rating"),
        F.avg("rating").over(w.rowsBetween(-(window - 1), 0)).alias("moving_avg"),
    ).withColumn("running_count", F.col("seq_no"))


def product_rating_trail(reviews: DataFrame, window: int = 5) -> DataFrame:
    """Per product, in (review_time, review_id) order: position, previous rating, moving mean of the last ``window``.

    A product with a large share of all reviews must not become one window
    task, so rows are numbered within (product, UTC day) blocks. A small
    table with one row per product-day carries, for every block, the number
    of earlier reviews and the last ``window - 1`` ratings before it; those
    complete the block-local position, previous rating and moving mean.
    """
    tail = window - 1
    r = reviews.select("review_id", "product_id", "review_time", "rating",
                       F.unix_date(F.to_date("review_time")).alias("_blk"))
    wb = Window.partitionBy("product_id", "_blk").orderBy("review_time", "review_id")
    r = (r.withColumn("_pos", F.row_number().over(wb))
          .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("product_id", "_blk")))
          .withColumn("_lag", F.lag("rating").over(wb))
          .withColumn("_sum", F.sum("rating").over(wb.rowsBetween(-tail, 0))))
    ends = r.filter(F.col("_pos") > F.col("_n") - tail)
    blocks = ends.groupBy("product_id", "_blk").agg(
        F.max("_n").alias("_n"),
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "rating"))), lambda x: x["rating"]).alias("_tail"))
    # One row per reviewed product-day: a bounded window per product.
    wp = Window.partitionBy("product_id").orderBy("_blk")
    blocks = blocks.select(
        "product_id", "_blk",
        F.coalesce(F.sum("_n").over(wp.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.flatten(F.collect_list("_tail").over(wp.rowsBetween(-tail, -1))).alias("_before"))
    j = r.join(blocks, ["product_id", "_blk"])
    need = F.greatest(F.lit(0), F.lit(window) - F.col("_pos"))
    carried = F.slice(F.reverse("_before"), 1, F.greatest(need, F.lit(1)))
    carried = F.when(need > 0, carried).otherwise(F.array().cast("array<double>"))
    carried_sum = F.aggregate(carried, F.lit(0.0), lambda acc, x: acc + x)
    local_n = F.least(F.col("_pos"), F.lit(window))
    moving = (F.col("_sum") + carried_sum) / (local_n + F.size(carried))
    prev = F.when(F.col("_pos") > 1, F.col("_lag")).otherwise(F.element_at("_before", -1))
    seq = (F.col("_off") + F.col("_pos")).cast("bigint")
    return j.select("review_id", "product_id", "review_time", "rating", seq.alias("seq_no"),
                    F.when(F.size("_before") > 0, prev).otherwise(F.col("_lag")).alias("prev_rating"),
                    moving.alias("moving_avg"), seq.alias("running_count"))


def most_reviewed(reviews: DataFrame, key: str, k: int = 10, extra_distinct: str | None = None) -> DataFrame:
    """Top ``k`` keys by review count, ties broken by key; a per-partition top-k then a merge."""
    aggs = [F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating")]
    if extra_distinct:
        aggs.append(F.count_distinct(extra_distinct).alias(f"n_{extra_distinct.replace('_id', '')}s"))
    per = reviews.groupBy(key).agg(*aggs)
    top = per.orderBy(F.col("n_reviews").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("n_reviews").desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def reviewer_category_overlap(reviews: DataFrame, a: str, b: str) -> DataFrame:
    """Reviewers in both categories, only in ``a`` and only in ``b``, with their reviews in a or b."""
    spark = reviews.sparkSession
    two = reviews.filter(F.col("category").isin(a, b))
    per = two.groupBy("reviewer_id").agg(
        F.max((F.col("category") == a).cast("int")).alias("in_a"),
        F.max((F.col("category") == b).cast("int")).alias("in_b"),
        F.count(F.lit(1)).alias("n"))
    seg = (F.when((F.col("in_a") == 1) & (F.col("in_b") == 1), "both")
           .when(F.col("in_a") == 1, "only_a").otherwise("only_b"))
    agg = per.groupBy(seg.alias("segment")).agg(F.count(F.lit(1)).alias("n_reviewers"), F.sum("n").alias("n_reviews"))
    segments = spark.createDataFrame([("both",), ("only_a",), ("only_b",)], "segment string")
    return (segments.join(agg, "segment", "left")
            .select("segment", F.coalesce("n_reviewers", F.lit(0)).cast("bigint").alias("n_reviewers"),
                    F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews")))


def review_text_normalize(current: DataFrame) -> DataFrame:
    """Normalised text, word count and an 80-character snippet per review."""
    n = current.select("review_id", norm_text(F.col("review_text")).alias("norm_text"))
    return n.select("review_id", "norm_text", word_count(F.col("norm_text")).alias("n_words"),
                    F.substring("norm_text", 1, 80).alias("snippet"))


def monthly_category_ratings(reviews: DataFrame) -> DataFrame:
    """Monthly counts and mean rating per category, with the change from the previous reviewed month."""
    m = reviews.withColumn("month", F.trunc(F.to_date("review_time"), "month"))
    per = m.groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"),
        F.min("review_time").alias("_first"), F.max("review_time").alias("_last"))
    # Windows run over (category, month) aggregates: at most one row per month per category.
    w = Window.partitionBy("category").orderBy("month")
    prev = F.lag("avg_rating").over(w)
    return per.select("category", "month", "n_reviews", "avg_rating", prev.alias("prev_avg"),
                      (F.col("avg_rating") - prev).alias("delta"),
                      F.datediff(F.to_date("_last"), F.to_date("_first")).cast("int").alias("days_span"))


def product_detail_fields(products: DataFrame) -> DataFrame:
    """Typed attributes from the JSON details text and the category path."""
    v = J.parse(F.col("details"))
    p = products.withColumn("_v", v).withColumn("_ok", J.is_object(F.col("details"), F.col("_v")))
    vv = F.col("_v")
    w, h, d = (J.get_number(vv, f"dims_cm.{x}") for x in ("w", "h", "d"))
    tags_t = J.jtype(vv, "tags")
    n_tags = (F.when(tags_t.isNull(), 0)
              .when(tags_t.startswith("ARRAY"), F.size(F.try_variant_get(vv, "$.tags", "array<variant>"))))
    ok = F.col("_ok")
    path = F.col("category_path")
    return p.select(
        "product_id",
        F.when(ok, J.get_str(vv, "color")).alias("color"),
        F.when(ok, J.get_int(vv, "weight_g")).alias("weight_g"),
        F.when(ok, (w * h * d)).cast("bigint").alias("dims_volume"),
        F.when(ok, n_tags).cast("int").alias("n_tags"),
        F.when(path.isNotNull(), F.size(path)).cast("int").alias("depth"),
        F.when(F.size(path) > 0, F.element_at(path, -1)).alias("leaf"),
        F.when(F.size(path) > 0, F.element_at(path, 1)).alias("root"),
    )


def helpful_reviews_per_product(current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most helpful current reviews per product by helpful votes, then vote ratio."""
    hv = F.element_at("helpful", 1)
    tv = F.element_at("helpful", 2)
    c = (current.filter(F.col("helpful").isNotNull() & (F.size("helpful") >= 2))
         .select("product_id", "review_id", hv.alias("helpful_votes"), tv.alias("total_votes"))
         .filter(F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull()
                 & (F.col("helpful_votes") <= F.col("total_votes")) & (F.col("total_votes") != 0))
         .withColumn("ratio", F.col("helpful_votes") / F.col("total_votes")))
    order = [F.col("helpful_votes").desc(), F.col("ratio").desc(), F.col("review_id").asc()]
    top = top_k_per_group(c, ["product_id"], order, k, salt_on=["review_id"])
    return top.select("product_id", F.col("rank").cast("int"), "review_id", "helpful_votes", "total_votes", "ratio")


def taxonomy_ancestors(tree: DataFrame) -> DataFrame:
    """(category_id, ancestor_id) for every node and each of its ancestors, itself included.

    Every step joins the pairs found so far with themselves, which doubles their reach, until
    no pair is new. So any depth takes few steps, and parents that form a circle end too.
    """
    itself = tree.select("category_id", F.col("category_id").alias("ancestor_id"))
    known = stored(itself.union(tree.where("parent_id IS NOT NULL").select("category_id", "parent_id")).distinct(), "ancestors")
    n, before = known.count(), 0
    while n > before:
        further = known.select(F.col("category_id").alias("ancestor_id"), F.col("ancestor_id").alias("_further"))
        known = stored(known.join(further, "ancestor_id").select("category_id", F.col("_further").alias("ancestor_id"))
                       .union(known).distinct(), "ancestors")
        n, before = known.count(), n
    return known


def category_tree_rollup(reviews: DataFrame, products: DataFrame, tree: DataFrame) -> DataFrame:
    """Review counts and mean rating for every taxonomy node, counting all descendants' reviews."""
    closure = taxonomy_ancestors(tree)
    rp = reviews.select("product_id", "rating").join(products.select("product_id", "category_id"), "product_id")
    # The closure has (nodes x depth) rows; it is broadcast only when its counted size is small.
    up = rp.join(broadcast_if_small(closure), "category_id", "inner")
    agg = up.groupBy(F.col("ancestor_id").alias("category_id")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("product_id").alias("n_products"),
        F.avg("rating").alias("avg_rating"))
    return agg.join(tree.select("category_id", "name", "level"), "category_id").select(
        "category_id", "name", "level", "n_reviews", "n_products", "avg_rating")


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Histogram of floor(rating) per category and the share of five-star reviews."""
    star = F.floor("rating")
    aggs = [F.sum(F.when(star == s, 1).otherwise(0)).cast("bigint").alias(f"n_{s}") for s in range(1, 6)]
    per = reviews.groupBy("category").agg(*aggs)
    total = sum((F.col(f"n_{s}") for s in range(1, 6)), F.lit(0))
    return per.select("category", *[f"n_{s}" for s in range(1, 6)], total.cast("bigint").alias("n_reviews"),
                      (F.col("n_5") / total).alias("share_5"))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products and categories, mean rating, time range, active days."""
    return reviews.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("category").alias("n_categories"), F.avg("rating").alias("avg_rating"),
        F.min("review_time").alias("first_review"), F.max("review_time").alias("last_review"),
        F.count_distinct(F.to_date("review_time")).alias("active_days"))


def duplicate_review_texts(current: DataFrame, min_words: int = 5) -> DataFrame:
    """Normalised texts of at least ``min_words`` words used by two or more reviewers."""
    n = current.select("review_id", "reviewer_id", "product_id", norm_text(F.col("review_text")).alias("norm_text"))
    n = n.filter(word_count(F.col("norm_text")) >= min_words)
    agg = n.groupBy("norm_text").agg(F.count(F.lit(1)).alias("n_reviews"),
                                     F.count_distinct("reviewer_id").alias("n_reviewers"),
                                     F.count_distinct("product_id").alias("n_products"))
    return agg.filter(F.col("n_reviewers") >= 2)


def lower_median_by_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact lower median of ``value`` per group, from a value histogram.

    Counting (group, value) pairs first bounds the sorted data by the number
    of distinct values rather than rows; the cumulative count then finds the
    k-th value with k = floor((n + 1) / 2).
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value)
    cum = hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cum = cum.withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
    middle = F.floor((F.col("_n") + 1) / 2)
    hit = cum.filter((F.col("_cum") >= middle) & (F.col("_cum") - F.col("_c") < middle))
    return hit.select(group, F.col(value).alias("median"))


def late_arrival_report(records: DataFrame, late_days: int = 2) -> DataFrame:
    """Per load month: rows, rows later than ``late_days``, share, longest delay in days, lower-median delay in hours."""
    rows = records.select("review_id", "ingested_at", "review_time").dropDuplicates(["review_id", "ingested_at"])
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("review_time")
    r = rows.select(F.trunc(F.to_date("ingested_at"), "month").alias("load_month"), lag_us.alias("lag_us"))
    day_us = 86400 * 1_000_000
    agg = r.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("lag_us") > late_days * day_us).cast("int")).cast("bigint").alias("n_late"),
        F.max("lag_us").alias("_max"))
    med = lower_median_by_group(r, "load_month", "lag_us")
    return agg.join(med, "load_month").select(
        "load_month", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("share_late"),
        F.floor(F.col("_max") / day_us).cast("bigint").alias("max_lag_days"),
        (F.col("median") / 3_600_000_000.0).alias("median_lag_hours"))


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per product: count, mean, sample standard deviation, extremes, verified count, time range."""
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("stddev_rating"), F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.count(F.when(F.col("verified"), 1)).alias("n_verified"),
        F.min("review_time").alias("first_review"), F.max("review_time").alias("last_review"))


def verified_rating_gap(reviews: DataFrame) -> DataFrame:
    """Mean rating of verified versus unverified reviews per category."""
    ver = F.col("verified")
    per = reviews.groupBy("category").agg(
        F.count(F.when(ver, 1)).alias("n_verified"), F.avg(F.when(ver, F.col("rating"))).alias("avg_verified"),
        F.count(F.when(~ver, 1)).alias("n_unverified"), F.avg(F.when(~ver, F.col("rating"))).alias("avg_unverified"))
    return per.withColumn("gap", F.col("avg_verified") - F.col("avg_unverified"))


def brand_leaderboard(reviews: DataFrame, products: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Brands (trimmed, lower case) ranked by mean rating among brands with at least ``min_reviews`` reviews."""
    key = F.lower(trim_ws(F.col("brand")))
    p = products.select("product_id", key.alias("brand_key")).filter(F.col("brand_key").isNotNull() & (F.col("brand_key") != ""))
    j = reviews.select("product_id", "rating").join(p, "product_id")
    agg = (j.groupBy("brand_key").agg(F.count(F.lit(1)).alias("n_reviews"),
                                      F.count_distinct("product_id").alias("n_products"),
                                      F.avg("rating").alias("avg_rating"))
           .filter(F.col("n_reviews") >= min_reviews))
    order = [F.col("avg_rating").desc(), F.col("n_reviews").desc(), F.col("brand_key").asc()]
    return global_rank(agg, order).select("rank", "brand_key", "n_reviews", "n_products", "avg_rating")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls and distinct non-null values (NaN is one value, not null)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [F.count(F.col(c)).alias(f"_nn_{c}"), F.count_distinct(F.col(c)).alias(f"_d_{c}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `_nn_{c}`, `_d_{c}`" for c in df.columns)
    long = wide.selectExpr("_rows", f"stack({len(df.columns)}, {stack}) AS (column_name, _nn, n_distinct)")
    return long.select("column_name", F.col("_rows").alias("n_rows"), (F.col("_rows") - F.col("_nn")).alias("n_null"),
                       F.col("n_distinct").cast("bigint"))


def review_term_counts(reviews_with_text: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent tokens per star (floor of rating), with how many reviews contain each."""
    # A review's repeats are counted in its row, so that tasks only remember each star's different tokens.
    per_review = reviews_with_text.select(F.floor("rating").cast("int").alias("star"),
                                          F.inline(token_times(word_tokens(norm_text(F.col("review_text"))))))
    per = per_review.groupBy("star", "token").agg(F.sum("times").alias("n"), F.count(F.lit(1)).alias("n_reviews"))
    # Spark compares strings by their UTF-8 bytes, which is code-point order.
    order = [F.col("n").desc(), F.col("token").asc()]
    top = top_k_per_group(per, ["star"], order, k, salt_on=["token"])
    return top.select("star", F.col("rank").cast("int"), "token", F.col("n").cast("bigint"),
                      F.col("n_reviews").cast("bigint"))


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Reviewers by month of first review, and how many of each cohort review in later months."""
    m = reviews.select("reviewer_id", F.trunc(F.to_date("review_time"), "month").alias("month")).distinct()
    first = m.groupBy("reviewer_id").agg(F.min("month").alias("cohort_month"))
    j = m.join(first, "reviewer_id")
    j = j.withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
    active = j.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("n_active"))
    size = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(size, "cohort_month").select(
        "cohort_month", "month_offset", "n_active", "cohort_size",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def rating_change_edits(records: DataFrame) -> DataFrame:
    """Reviews loaded at two or more times, with the first and latest rating and whether it changed."""
    per = records.groupBy("review_id").agg(
        F.count_distinct("ingested_at").alias("n_versions"),
        F.min_by(F.struct("rating", "ingested_at"), "ingested_at").alias("_f"),
        F.max_by(F.struct("rating", "ingested_at"), "ingested_at").alias("_l"))
    per = per.filter(F.col("n_versions") >= 2)
    # <=> treats two nulls as equal; Spark also treats NaN as equal to NaN.
    return per.select("review_id", F.col("n_versions").cast("bigint"),
                      F.col("_f.rating").alias("first_rating"), F.col("_l.rating").alias("last_rating"),
                      F.col("_f.ingested_at").alias("first_loaded"), F.col("_l.ingested_at").alias("last_loaded"),
                      (~F.col("_f.rating").eqNullSafe(F.col("_l.rating"))).alias("changed"))


def review_length_quantiles(reviews_with_text: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of review length in words per category (rank error 1/accuracy)."""
    n = reviews_with_text.select("category", word_count(norm_text(F.col("review_text"))).alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    agg = n.groupBy("category").agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("_q"))
    return agg.select("category", "n_reviews", *[F.col("_q")[i].cast("int").alias(name)
                                                  for i, name in enumerate(("p50", "p90", "p99"))])


def review_velocity_spikes(reviews: DataFrame, lookback_days: int = 28, min_reviews: int = 10,
                           factor: float = 3.0) -> DataFrame:
    """Product-days with at least ``min_reviews`` reviews and ``factor`` times the trailing daily mean."""
    daily = reviews.groupBy("product_id", F.to_date("review_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"))
    dn = F.unix_date("day")
    # One row per reviewed product-day, so the window is bounded by days, not reviews.
    w = Window.partitionBy("product_id").orderBy(dn).rangeBetween(-lookback_days, -1)
    d = daily.withColumn("baseline", F.coalesce(F.sum("n_reviews").over(w), F.lit(0)) / float(lookback_days))
    return (d.filter((F.col("n_reviews") >= min_reviews) & (F.col("n_reviews") >= factor * F.col("baseline")))
             .select("product_id", "day", "n_reviews", "baseline", "avg_rating"))


def repeat_reviews_same_product(current: DataFrame) -> DataFrame:
    """(reviewer, product) pairs with two or more reviews, time range and valid rating range."""
    ok = rating_in_range(F.col("rating"))
    per = current.groupBy("reviewer_id", "product_id").agg(
        F.count_distinct("review_id").alias("n_reviews"),
        F.min("review_time").alias("first_review"), F.max("review_time").alias("last_review"),
        F.min(F.when(ok, F.col("rating"))).alias("min_rating"), F.max(F.when(ok, F.col("rating"))).alias("max_rating"))
    return per.filter(F.col("n_reviews") >= 2)
