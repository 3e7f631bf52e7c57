"""Erase everything that names a reviewer from stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from reviewflow.session import stored


def named_in(df: DataFrame, ids: Sequence[str]) -> Column:
    """Those of ``ids`` that occur in a text or binary column of the row, also inside longer values.

    They are compared byte by byte in UTF-8, so texts that don't parse and messages that don't
    decode are searched too, and no character has a special meaning.
    """
    def occurs(wanted: Column) -> Column:
        found = [F.lit(False)]
        for field in df.schema:
            if isinstance(field.dataType, (StringType, BinaryType)):
                part = wanted.cast("binary") if isinstance(field.dataType, BinaryType) else wanted
                found.append(F.coalesce(F.contains(df[f"`{field.name}`"], part), F.lit(False)))
        return reduce(or_, found)

    return F.filter(F.array(*[F.lit(i) for i in ids]), occurs)


def erase_reviewers(spark: SparkSession, tables: Mapping[str, DataFrame], reviewer_ids: Sequence[str], folder: str) -> DataFrame:
    """Write every table anew as ``folder``/<name>.parquet, without the rows that name one of ``reviewer_ids``.

    Returns (store, reviewer_id, n_erased, n_left) for every table and id. A row that names
    several reviewers counts for each; ``n_left`` is read from the table as written. All other
    rows stay as they are, and the given tables are only read. An empty id would name every
    row and is refused.
    """
    ids = list(dict.fromkeys(reviewer_ids))
    if not ids or not all(ids):
        raise ValueError("reviewer ids must be given and must not be empty")
    report = None
    for store, table in tables.items():
        named = named_in(table, ids)
        path = f"{folder}/{store}.parquet"
        table.where(F.size(named) == 0).write.parquet(path)
        left = spark.read.schema(table.schema).parquet(path).count()
        erased = table.select(F.explode(named).alias("reviewer_id")).groupBy("reviewer_id").agg(F.count("*").alias("n"))
        asked = spark.createDataFrame([(store, i, left) for i in ids], "store string, reviewer_id string, n_left long")
        rows = asked.join(erased, "reviewer_id", "left").select(
            "store", "reviewer_id", F.coalesce("n", F.lit(0)).alias("n_erased"), "n_left")
        report = rows if report is None else report.union(rows)
    # Stored, so that the report stays right when the new tables take the place of the old.
    return stored(report, "erased")
