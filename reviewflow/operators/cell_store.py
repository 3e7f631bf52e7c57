"""The keyed review store and the warehouse: bulk load, comparison, and values in force at a moment.

A bulk load writes reviews as cells in files sorted by row key. Every file has a key range
of its own, so a reader of some keys opens only the files that may hold them.
"""

from __future__ import annotations

import os
import uuid
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewflow.functions.jsonfields import DECIMAL_TEXT
from reviewflow.operators.keyed import CELL
from reviewflow.operators.reviews import latest_versions
from reviewflow.session import stored

MOST_RANGE_BYTES = 268_435_456
CELL_SCHEMA = "row_key string, family string, qualifier string, value string, cell_ts timestamp"
# Bytes that a cell takes beside its key and value: family, qualifier and time.
CELL_OVERHEAD = 24


def finite(number: Column) -> Column:
    """The number, or null if it is NaN or infinite."""
    return F.when(~F.isnan(number) & (F.abs(number) != float("inf")), number)


def number_text(number: Column) -> Column:
    """A finite number as its shortest decimal text, whole numbers without a point; null for others."""
    exact = finite(number).cast("string").try_cast("decimal(38,18)")
    return F.when(exact == 0, "0").otherwise(F.regexp_replace(exact.cast("string"), r"\.?0+$", ""))


def reviews_by_key(records: DataFrame) -> DataFrame:
    """Current reviews with their ``row_key`` (product_id#reviewer_id), the latest review of each key."""
    current = latest_versions(records).withColumn("row_key", F.concat("product_id", F.lit("#"), "reviewer_id"))
    others = [name for name in current.columns if name != "row_key"]
    return (current.groupBy("row_key").agg(F.max_by(F.struct(*others), F.struct("review_time", "review_id")).alias("_row"))
            .select("row_key", "_row.*"))


def review_cells(reviews: DataFrame) -> DataFrame:
    """The fields of each review as text cells (row_key, family, qualifier, value, cell_ts); nulls give no cell."""
    votes = F.when((F.size("helpful") == 2) & F.forall("helpful", lambda x: x.isNotNull()),
                   F.concat_ws("/", F.col("helpful").cast("array<string>")))
    fields = [("r", "rating", number_text(F.col("rating"))), ("r", "summary", F.col("summary")), ("r", "text", F.col("review_text")),
              ("m", "helpful", votes), ("m", "verified", F.col("verified").cast("string"))]
    cells = F.array(*(F.struct(F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), value.alias("value"))
                      for family, qualifier, value in fields))
    return (reviews.select("row_key", F.inline(cells), F.col("ingested_at").alias("cell_ts"))
            .where("value IS NOT NULL").select("row_key", "family", "qualifier", "value", "cell_ts"))


def range_starts(cells: DataFrame, most_bytes: int) -> list[str]:
    """First keys of consecutive key ranges, each of at most ``most_bytes``, in order.

    Keys are put in order with their sizes alone. A range ends where half of the limit is
    reached, so it stays within the limit unless one key alone takes more than the other
    half. There is one start for about every 128 MiB of cells.
    """
    size = F.octet_length("row_key") + F.octet_length("value") + CELL_OVERHEAD
    keys = cells.groupBy("row_key").agg(F.sum(size).alias("bytes"))
    ranged = stored(keys.repartitionByRange("row_key").withColumn("task", F.spark_partition_id()), "key-sizes")
    # One row for each task.
    before = ranged.groupBy("task").agg(F.sum("bytes").alias("n")).select(
        "task", F.expr("sum(n) OVER (ORDER BY task) - n").alias("before"))
    within = F.sum("bytes").over(Window.partitionBy("task").orderBy("row_key")) - F.col("bytes")
    place = F.floor((F.col("before") + F.col("within")) / max(1, most_bytes // 2))
    starts = (ranged.withColumn("within", within).join(F.broadcast(before), "task")
              .groupBy(place.alias("place")).agg(F.min("row_key").alias("start")))
    return sorted(row["start"] for row in starts.collect())


def bulk_load(cells: DataFrame, store: str, most_bytes: int = MOST_RANGE_BYTES) -> str:
    """Write ``cells`` to a new folder of ``store``, one sorted file a key range; returns the folder."""
    cells = stored(cells, "cells")
    starts = range_starts(cells, most_bytes)

    @F.arrow_udf("int")
    def key_range(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(starts, key) - 1 for key in keys.to_pylist()], pa.int32())

    folder = os.path.join(store, f"load-{uuid.uuid4().hex}")
    (cells.withColumn("range", key_range("row_key")).repartition(max(1, len(starts)), "range")
     .sortWithinPartitions("range", *CELL).write.partitionBy("range").parquet(folder))
    return folder


def loaded_cells(spark: SparkSession, store: str) -> DataFrame:
    """The cells of all loads of ``store``; the latest value counts where several loads hold a cell."""
    cells = spark.read.schema(CELL_SCHEMA).parquet(os.path.join(store, "load-*", "range=*"))
    return cells.groupBy(*CELL).agg(F.max(F.struct("cell_ts", "value")).alias("_top")).select(*CELL, "_top.value", "_top.cell_ts")


def compared_ratings(reviews: DataFrame, live: DataFrame) -> DataFrame:
    """For every row key of ``reviews`` or of the live cells ``live``: both ratings and how they compare.

    Ratings are compared as numbers, so 4 equals 4.0; one that is no finite number is null.
    """
    number = F.when(F.col("value").rlike(DECIMAL_TEXT), finite(F.col("value").try_cast("double")))
    in_store = live.where("family = 'r' AND qualifier = 'rating'").select("row_key", number.alias("store_rating"), F.lit(True).alias("_s"))
    in_warehouse = reviews.select("row_key", finite(F.col("rating")).alias("warehouse_rating"), F.lit(True).alias("_w"))
    status = (F.when(F.col("_s").isNull(), "missing_in_store").when(F.col("_w").isNull(), "missing_in_warehouse")
              .when(F.col("warehouse_rating").eqNullSafe(F.col("store_rating")), "equal").otherwise("different"))
    return in_warehouse.join(in_store, "row_key", "full").select("row_key", "warehouse_rating", "store_rating", status.alias("status"))


def ratings_at_votes(changes: DataFrame, block: str = "month") -> DataFrame:
    """For every helpful-vote update of the change log, the rating that its row key had at that moment.

    The newest rating up to the vote counts unless a delete at or after it, up to the vote,
    hides it. Both are running maxima over time. They run within blocks of time, and each
    block starts from the maxima of the blocks before, so a key with a long history is
    spread over its blocks.
    """
    is_vote = F.expr("op = 'Put' AND family = 'm' AND qualifier = 'helpful'")
    put = F.when(F.expr("op = 'Put' AND family = 'r' AND qualifier = 'rating'"), F.struct("cell_ts", "seq", "value"))
    deleted = F.expr("(op = 'DeleteColumn' AND family = 'r' AND qualifier = 'rating') OR (op = 'DeleteFamily' AND family = 'r')")
    events = changes.select("row_key", "seq", "cell_ts", F.date_trunc(block, "cell_ts").alias("_block"), put.alias("_put"),
                            F.when(deleted, F.col("cell_ts")).alias("_deleted"), F.when(is_vote, F.struct("value")).alias("_vote"))
    events = events.where("_put IS NOT NULL OR _deleted IS NOT NULL OR _vote IS NOT NULL")
    earlier = Window.partitionBy("row_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("row_key", "_block").agg(F.max("_put").alias("_p"), F.max("_deleted").alias("_d"))
               .select("row_key", "_block", F.max("_p").over(earlier).alias("_put_before"), F.max("_d").over(earlier).alias("_deleted_before")))
    # A range frame takes in all events at the very time of the vote.
    so_far = Window.partitionBy("row_key", "_block").orderBy("cell_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (events.withColumn("_p", F.max("_put").over(so_far)).withColumn("_d", F.max("_deleted").over(so_far))
             .where("_vote IS NOT NULL").join(carried, ["row_key", "_block"])
             .withColumn("_p", F.greatest("_p", "_put_before")).withColumn("_d", F.greatest("_d", "_deleted_before")))
    live = F.when(F.col("_d").isNull() | (F.col("_p.cell_ts") > F.col("_d")), F.col("_p"))
    return found.select("seq", "row_key", F.col("cell_ts").alias("voted_at"), F.col("_vote.value").alias("votes"),
                        live["value"].alias("rating"), live["cell_ts"].alias("rating_ts"))
