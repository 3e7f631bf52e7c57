"""Estimated reviewers of date ranges against exact counts."""

import datetime as dt

from pyspark.sql import functions as F

from reviewflow.operators.activity import active_reviewers, daily_summaries
from reviewflow.plans import reports


def test_ranges_count_each_reviewer_once(spark):
    at = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [("Toys", f"r{i % 4000}", at + dt.timedelta(days=i % 7)) for i in range(9000)] + [("Music", "r1", at)]
    summaries = daily_summaries(spark.createDataFrame(rows, "category string, reviewer_id string, review_time timestamp"))
    first = dt.date(2024, 3, 1)
    ranges = [(first, first), (first, first + dt.timedelta(days=6)), (first - dt.timedelta(days=9), first), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in active_reviewers(summaries, spark.createDataFrame(ranges, "first_day date, last_day date")).collect()}
    assert len(found) == 6
    for (category, start, end), (n, estimate) in found.items():
        inside = [who for c, who, when in rows if c == category and start <= when.date() <= end]
        assert n == len(inside) and abs(estimate - len(set(inside))) <= 0.05 * len(set(inside)) + 1


def test_stored_reviews_stay_within_the_error(spark, sf):
    reviews = reports._valid(spark, sf).select("category", "reviewer_id", F.to_date("review_time").alias("on"))
    found = reports.active_reviewers_by_date_range(spark, sf)
    exact = (found.select("category", "day").join(reviews, "category").where("on BETWEEN date_sub(day, 29) AND day")
             .groupBy("category", "day").agg(F.count("*").alias("n"), F.count_distinct("reviewer_id").alias("exact")))
    both = found.join(exact, ["category", "day"], "full")
    right = "n <=> n_reviews AND abs(active_reviewers - exact) <= 0.05 * exact + 1"
    assert both.count() > 1000 and both.where(f"NOT coalesce({right}, false)").count() == 0
