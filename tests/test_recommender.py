"""Errors, held-out ratings and recommendations of the matrix factorisation."""

import datetime as dt

from pyspark.sql import functions as F
from reviewflow.plans import reports


def errors(found):
    mean = found.where("NOT held_out").agg(F.avg("rating")).first()[0]
    rows = found.groupBy("held_out").agg(F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2)).alias("model"),
                                         F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("mean")).collect()
    return {r["held_out"]: r["model"] / r["mean"] for r in rows}


def test_errors_and_recommendations_on_stored_reviews(spark, sf, tmp_path):
    folder = str(tmp_path / "model")
    found = reports.rating_recommender(spark, sf, folder).cache()
    ratio = errors(found)
    assert ratio[False] <= 0.9 and ratio[True] <= 1.2
    assert found.where("predicted IS NULL OR predicted < 1 OR predicted > 5").count() == 0
    lists = spark.read.parquet(f"{folder}/recommendations")
    per = lists.groupBy("reviewer_id").agg(F.count_distinct("product_id").alias("n"), F.max("rank").alias("last"))
    assert per.where("n != 10 OR last != 10").count() == 0
    assert per.count() == found.where("NOT held_out").select("reviewer_id").distinct().count()
    assert lists.join(found, ["reviewer_id", "product_id"]).count() == 0
