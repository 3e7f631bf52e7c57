"""Batch reports over the warehouse review table, the product catalog and the taxonomy.

Each function takes ``(spark, base)`` where ``base`` is the folder holding the
stored tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.operators import activity, also_reviewed, analytics as A, fair_ratings, graph, recommender, search_index
from reviewflow.operators import reviews as R
from reviewflow.operators.ratings import avg_rating_per_category as _avg_per_category
from reviewflow.session import fresh_dir, stored, use_utc
from reviewflow.sources.tables import read_table

UTC = dt.timezone.utc


def _records(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "review_records")


def _valid(spark: SparkSession, base: str) -> DataFrame:
    return R.current_valid_reviews(_records(spark, base))


def _valid_with_text(spark: SparkSession, base: str) -> DataFrame:
    recs = _records(spark, base).select("review_id", "product_id", "reviewer_id", "category", "rating",
                                        "review_text", "review_time", "ingested_at")
    cur = R.latest_versions(recs).withColumn("category", R.trim_ws(F.col("category")))
    return cur.filter(R.rating_in_range(F.col("rating")) & (F.length("category") > 0))


def _current(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    recs = _records(spark, base)
    if cols:
        recs = recs.select("review_id", "ingested_at", *cols)
    return R.latest_versions(recs)


def avg_rating_per_category(spark: SparkSession, base: str) -> DataFrame:
    """Average rating per trimmed category over current, valid reviews."""
    return _avg_per_category(_valid(spark, base))


def current_reviews(spark: SparkSession, base: str) -> DataFrame:
    return R.current_reviews(_records(spark, base))


def category_normalize(spark: SparkSession, base: str) -> DataFrame:
    return R.category_spellings(_records(spark, base), read_table(spark, base, "category_tree"))


# Parameterised SQL over the registered view of current valid reviews. The
# arguments are bound as values by Spark's parameter markers.
PRODUCT_STATS_SQL = """
SELECT CAST(:product AS STRING) AS product_id,
       count(*) AS n_reviews,
       avg(rating) AS avg_rating,
       count_if(rating = 5) AS n_five,
       min(review_time) AS first_review,
       max(review_time) AS last_review
FROM current_valid_reviews
WHERE product_id = :product AND review_time >= :start AND review_time < :stop
"""


def sql_query(spark: SparkSession, text: str, args: dict | None = None,
              views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL (CTEs and subqueries allowed) with bound arguments over registered views."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})


def product_stats(spark: SparkSession, base: str, product: str, start: dt.datetime,
                  stop: dt.datetime) -> DataFrame:
    """Rating statistics of one product in [start, stop), always one row."""
    return sql_query(spark, PRODUCT_STATS_SQL, {"product": product, "start": start, "stop": stop},
                     {"current_valid_reviews": _valid(spark, base)})


def sql_product_stats(spark: SparkSession, base: str) -> DataFrame:
    return product_stats(spark, base, "B000002397", dt.datetime(2023, 6, 1, tzinfo=UTC),
                         dt.datetime(2024, 1, 1, tzinfo=UTC))


def review_product_join(spark: SparkSession, base: str) -> DataFrame:
    return A.review_product_join(_valid(spark, base), read_table(spark, base, "products"))


def product_review_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.product_review_counts(read_table(spark, base, "products"), _valid(spark, base))


def unreviewed_products(spark: SparkSession, base: str) -> DataFrame:
    return A.unreviewed_products(read_table(spark, base, "products"), _records(spark, base))


def orphan_reviews(spark: SparkSession, base: str) -> DataFrame:
    cur = _current(spark, base, "product_id", "reviewer_id", "review_time")
    return A.orphan_reviews(cur, read_table(spark, base, "products"))


def rating_band_join(spark: SparkSession, base: str) -> DataFrame:
    return A.rating_band_join(_valid(spark, base))


def price_band_ratings(spark: SparkSession, base: str) -> DataFrame:
    return A.price_band_ratings(_valid(spark, base), read_table(spark, base, "products"))


def distinct_reviewers_per_category(spark: SparkSession, base: str) -> DataFrame:
    return A.distinct_reviewers_per_category(_valid(spark, base), min_reviewers=10)


def approx_distinct_reviewers_per_category(spark: SparkSession, base: str) -> DataFrame:
    return A.approx_distinct_reviewers_per_category(_valid(spark, base))


def rating_rollup(spark: SparkSession, base: str) -> DataFrame:
    return A.rating_rollup(_valid(spark, base))


def top_products_per_category(spark: SparkSession, base: str) -> DataFrame:
    return A.top_products_per_category(_valid(spark, base))


def product_rating_trail(spark: SparkSession, base: str) -> DataFrame:
    return A.product_rating_trail(_valid(spark, base))


def most_reviewed_products(spark: SparkSession, base: str) -> DataFrame:
    top = A.most_reviewed(_valid(spark, base), "product_id", 10)
    return top.select("rank", "product_id", "n_reviews", "avg_rating")


def top_reviewers(spark: SparkSession, base: str) -> DataFrame:
    top = A.most_reviewed(_valid(spark, base), "reviewer_id", 10, extra_distinct="product_id")
    return top.select("rank", "reviewer_id", "n_reviews", "n_products", "avg_rating")


def reviewer_category_overlap(spark: SparkSession, base: str) -> DataFrame:
    return A.reviewer_category_overlap(_valid(spark, base), "Audio Gear", "Kitchenware")


def review_text_normalize(spark: SparkSession, base: str) -> DataFrame:
    return A.review_text_normalize(_current(spark, base, "review_text"))


def monthly_category_ratings(spark: SparkSession, base: str) -> DataFrame:
    return A.monthly_category_ratings(_valid(spark, base))


def product_detail_fields(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return A.product_detail_fields(read_table(spark, base, "products"))


def helpful_reviews_per_product(spark: SparkSession, base: str) -> DataFrame:
    return A.helpful_reviews_per_product(_current(spark, base, "product_id", "helpful"))


def category_tree_rollup(spark: SparkSession, base: str) -> DataFrame:
    return A.category_tree_rollup(_valid(spark, base), read_table(spark, base, "products"),
                                  read_table(spark, base, "category_tree"))


def rating_distribution(spark: SparkSession, base: str) -> DataFrame:
    return A.rating_distribution(_valid(spark, base))


def reviewer_activity(spark: SparkSession, base: str) -> DataFrame:
    return A.reviewer_activity(_valid(spark, base))


def duplicate_review_texts(spark: SparkSession, base: str) -> DataFrame:
    return A.duplicate_review_texts(_current(spark, base, "reviewer_id", "product_id", "review_text"))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return A.late_arrival_report(_records(spark, base))


def product_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.product_rating_summary(_valid(spark, base))


def verified_rating_gap(spark: SparkSession, base: str) -> DataFrame:
    return A.verified_rating_gap(_valid(spark, base))


def brand_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return A.brand_leaderboard(_valid(spark, base), read_table(spark, base, "products"))


def review_records_profile(spark: SparkSession, base: str) -> DataFrame:
    return A.column_profile(_records(spark, base))


def review_term_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.review_term_counts(_valid_with_text(spark, base))


def reviewer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return A.reviewer_cohorts(_valid(spark, base))


def rating_change_edits(spark: SparkSession, base: str) -> DataFrame:
    return A.rating_change_edits(_records(spark, base).select("review_id", "rating", "ingested_at"))


def review_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.review_length_quantiles(_valid_with_text(spark, base))


def review_velocity_spikes(spark: SparkSession, base: str) -> DataFrame:
    return A.review_velocity_spikes(_valid(spark, base))


def repeat_reviews_same_product(spark: SparkSession, base: str) -> DataFrame:
    return A.repeat_reviews_same_product(_current(spark, base, "reviewer_id", "product_id", "review_time", "rating"))


def near_duplicate_reviews(spark: SparkSession, base: str) -> DataFrame:
    from reviewflow.operators.similarity import near_duplicates
    return near_duplicates(_current(spark, base, "review_text"), threshold=0.8)


def user_functions(spark: SparkSession, base: str) -> DataFrame:
    """A user's scalar, aggregate and table functions registered and called from SQL."""
    from reviewflow.functions.udfs import register_review_functions
    register_review_functions(spark)
    _valid_with_text(spark, base).createOrReplaceTempView("current_valid_reviews")
    return spark.sql(USER_FUNCTIONS_SQL)


# Calls the registered functions: star_label (scalar), rating_median (aggregate)
# and review_words (table function, one row per word of a text).
USER_FUNCTIONS_SQL = """
WITH words AS (
  SELECT r.category, w.word
  FROM current_valid_reviews r, LATERAL review_words(r.review_text) w
)
SELECT c.category, c.n_reviews, m.median_rating, c.label, coalesce(w.n_words, 0) AS n_words
FROM (
  SELECT category, count(*) AS n_reviews, star_label(avg(rating)) AS label
  FROM current_valid_reviews GROUP BY category
) c
JOIN (SELECT category, rating_median(rating) AS median_rating FROM current_valid_reviews GROUP BY category) m
  ON c.category = m.category
LEFT JOIN (SELECT category, count(*) AS n_words FROM words GROUP BY category) w ON c.category = w.category
"""


# ---------------------------------------------------------------- reviewers and products as a network

def five_core_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The reviews left when every reviewer and every product must have five of them."""
    current = _current(spark, base, "reviewer_id", "product_id", "rating")
    return graph.dense_core(current.drop("ingested_at")).select(
        "review_id", "reviewer_id", "product_id", "rating", "reviewer_reviews", "product_reviews")


def copied_text_reviewer_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of reviewers who post the same texts, a sign of organised fake reviews."""
    return graph.copied_text_groups(_current(spark, base, "reviewer_id", "review_text"))


def rating_recommender(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Predicted and given rating of every reviewer and product pair.

    Stores the model and, as a table beside it, ten recommendations per reviewer.
    """
    folder = folder or fresh_dir(spark, "recommender")
    pairs = stored(recommender.rated_pairs(_valid(spark, base)), "rated-pairs")
    recommender.learn(pairs, folder)
    model = recommender.Recommender(spark, folder)
    model.recommend(pairs).write.parquet(f"{folder}/recommendations")
    return model.predict(pairs)


def active_reviewers_by_date_range(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Estimated number of active reviewers per category in the ``days`` days up to each day with a review."""
    summaries = stored(activity.daily_summaries(_valid(spark, base)), "daily-summaries")
    ranges = summaries.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day")).distinct()
    found = activity.active_reviewers(summaries, ranges).withColumnRenamed("last_day", "day")
    return found.join(summaries.select("category", "day"), ["category", "day"], "left_semi").select(
        "category", "day", "n_reviews", "active_reviewers")


def products_reviewed_together(spark: SparkSession, base: str) -> DataFrame:
    """For each product the five products that share most reviewers with it."""
    return also_reviewed.also_reviewed(_current(spark, base, "product_id", "reviewer_id"))


def reviewer_adjusted_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Average product ratings, and the same corrected for harsh and lenient reviewers."""
    return fair_ratings.adjusted_ratings(_valid(spark, base))


SEARCHES = ("battery broke after two weeks", "Quiet fan, easy to clean", "très bien")


def review_search_index(spark: SparkSession, base: str, searches: Sequence[str] = SEARCHES, folder: str | None = None) -> DataFrame:
    """Write a word index of all review texts, and answer ``searches`` from it with ten reviews each."""
    folder = folder or fresh_dir(spark, "search-index")
    search_index.build_index(_current(spark, base, "review_text"), folder)
    return search_index.search(spark, folder, searches)
