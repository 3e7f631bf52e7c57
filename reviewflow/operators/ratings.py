"""Rating aggregates over current valid reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.operators.reviews import rating_in_range
from reviewflow.functions.text import trim_ws


def avg_rating_per_category(reviews: DataFrame, category: str = "category",
                            rating: str = "rating") -> DataFrame:
    """One row per category: number of reviews, rating sum and unrounded mean.

    Keeps sum and count so partial results merge by addition. Plans as a
    partial hash aggregate, one exchange on the category, final aggregate.
    """
    return (reviews.groupBy(F.col(category).alias("category"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum(F.col(rating)).alias("rating_sum"))
            .select("category", "n_reviews", "rating_sum",
                    (F.col("rating_sum") / F.col("n_reviews")).alias("avg_rating")))


def valid_category_ratings(parsed: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Trimmed category and rating of parsed lines that pass validation."""
    cat = trim_ws(F.col("category"))
    return (parsed.filter(F.col("is_object") & F.col("category").isNotNull() & (F.length(cat) > 0)
                          & rating_in_range(F.col("rating"), lo, hi))
            .select(cat.alias("category"), "rating"))
