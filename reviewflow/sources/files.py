"""Landing files and result part files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RESULT_SCHEMA = "category string, avg_rating double"


def review_scan(spark: SparkSession, path: str, fmt: str = "text", schema: str | None = None) -> DataFrame:
    """Read every review file under ``path``.

    ``fmt="text"`` gives one row per physical line (column ``line``), split on
    line feeds only, so a stray carriage return stays inside its line; the
    file path is kept as ``file_path``. JSON lines, CSV and Parquet use the
    given fixed schema.
    """
    if fmt == "text":
        df = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
              .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path")))
        return df
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema:
        reader = reader.schema(schema)
    return reader.format(fmt).load(path)


def result_write(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``category<TAB>avg_rating`` part files without header.

    The default mode refuses an existing folder, as the original batch job did.
    White space inside values is written as is; values holding tabs, quotes or
    line breaks are quoted so they read back exactly.
    """
    (df.select("category", "avg_rating").write.mode(mode)
       .option("sep", "\t").option("header", "false")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def result_read(spark: SparkSession, path: str, schema: str = RESULT_SCHEMA) -> DataFrame:
    """Read all ``part-*`` files of a result folder back with a fixed schema."""
    return (spark.read.schema(schema).option("sep", "\t").option("header", "false").option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(os.path.join(path, "part-*")))


def landing_line_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of newly arrived landing files as (file_name, block, line), ``file_name`` relative to ``root``.

    Large files are read in several blocks at once; ``block`` is where a line's block starts in its file.
    """
    src = root.rstrip("/")
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    name = F.regexp_replace(F.col("_metadata.file_path"), r"^(file:)?/*" + _escape(os.path.abspath(src)) + "/", "")
    return reader.format("text").load(src).select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) with 1-based numbers, from (file_name, block, line) in the order of reading.

    A block's lines are counted where they are read; only the counts of the blocks are put in order.
    """
    lines = lines.withColumn("at", F.monotonically_increasing_id())
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, ["file_name", "block"]).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def _escape(path: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in path.lstrip("/"))
