"""Top-k and ranking that stay parallel when a group or the whole input is large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.session import fresh_dir


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 32,
                    salt_on: Sequence[str] | None = None) -> DataFrame:
    """Exact top-k rows per group with positions 1..k (no shared ranks).

    A hot group would put all its rows into one window task, so ranking runs
    twice: first within (group, salt) buckets, keeping k rows each, then over
    the at most k * salt_buckets survivors per group. ``order`` must be a total
    order within a group for the result to be deterministic.
    """
    salt_src = [F.col(c) for c in (salt_on or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return (local.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)
                 .drop("_salt", "_r"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Positions 1..n over the whole input without moving it into one task.

    Range-partitions on the sort key, numbers rows within each partition, and
    adds the row counts of all earlier partitions. The partitioned rows are stored
    once, as Spark samples new range bounds whenever it repeats the partitioning. The offsets table has one
    row per partition, so broadcasting it is bounded by the partition count.
    ``order`` must be a total order.
    """
    n = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    path = fresh_dir(df.sparkSession, "ranged")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    w = Window.partitionBy("_pid").orderBy(*order)
    local = ranged.withColumn("_pos", F.row_number().over(w))
    counts = local.groupBy("_pid").agg(F.max("_pos").alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
                 .withColumn(rank_col, (F.col("_pos") + F.col("_off")).cast("int"))
                 .drop("_pid", "_pos", "_off"))
