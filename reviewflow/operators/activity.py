"""How many different reviewers were active in any range of days, from stored daily summaries.

Daily counts of reviewers cannot be added, as a reviewer may be active on several days. The
summaries keep a mergeable sketch of the reviewer ids instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8%, so an error of 5% is six times as large.
SKETCH_SIZE = 14


def daily_summaries(reviews: DataFrame) -> DataFrame:
    """One row per category and UTC day: the number of reviews and a sketch of their reviewers."""
    day = F.to_date("review_time").alias("day")
    return reviews.groupBy("category", day).agg(F.count("*").alias("n_reviews"), F.hll_sketch_agg("reviewer_id", SKETCH_SIZE).alias("reviewers"))


def active_reviewers(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """(category, first_day, last_day, n_reviews, active_reviewers) for each range (first_day, last_day) of days.

    Both ends belong to the range. Categories without a review in a range have no row. Each
    range becomes one row for each of its days, so the join needs no scan of all summaries.
    """
    days = ranges.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    return (summaries.join(days, "day").groupBy("category", "first_day", "last_day")
            .agg(F.sum("n_reviews").alias("n_reviews"), F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("active_reviewers")))
