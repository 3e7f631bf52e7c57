"""Salted top-k and distributed ranking equal the plain window versions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewflow.operators.ranking import global_rank, top_k_per_group


def test_top_k_per_group_equals_window(spark):
    # A hot group holding most rows, plus small groups and ties broken by id.
    rows = [("hot", i, i % 7) for i in range(3000)] + [(f"g{j}", i, i % 3) for j in range(20) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 3, salt_buckets=8, salt_on=["id"])
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).filter("rank <= 3")
    assert sorted(map(tuple, got.select("g", "id", "rank").collect())) == sorted(map(tuple, want.select("g", "id", "rank").collect()))


def test_global_rank_equals_window(spark):
    df = spark.range(0, 5000).selectExpr("id", "id % 97 AS v")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = global_rank(df, order, num_partitions=6).select("id", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("id", "rank")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_global_rank_numbers_many_keys_once(spark):
    df = spark.range(0, 200_000).selectExpr("id", "xxhash64(id) AS v", "repeat('x', int(id % 50)) AS extra")
    ranked = global_rank(df, [F.col("v").asc(), F.col("id").asc()], num_partitions=8).select("rank", "id")
    got = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (200_000, 200_000, 1, 200_000)
