"""Catalog tables: create, replace partitions, read by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def create_partitioned_table(df: DataFrame, name: str, partition_by: Sequence[str], path: str) -> None:
    """Create (or replace) an external catalog table stored as Parquet under ``path``."""
    (df.write.mode("overwrite").format("parquet").partitionBy(*partition_by)
       .option("path", path).saveAsTable(name))


def overwrite_partitions(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace only the partitions present in ``df``; all other partitions stay as they are.

    ``insertInto`` follows the session's partition-overwrite mode (the writer
    option is ignored there), so the mode is switched to dynamic for this write
    and restored afterwards. Columns are matched to the table by name.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "STATIC")
    spark.conf.set(key, "dynamic")
    try:
        cols = spark.table(name).columns
        df.select(*cols).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)


def append_rows(df: DataFrame, name: str) -> None:
    """Append rows to an existing catalog table, columns matched by name."""
    cols = df.sparkSession.table(name).columns
    df.select(*cols).write.insertInto(name, overwrite=False)


def read_table_by_name(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table; filters on partition columns prune partitions."""
    return spark.table(name)
