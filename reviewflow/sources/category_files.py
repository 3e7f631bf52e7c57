"""Review files in several formats, whose names alone tell the category.

A file is named ``<category>.<anything>.jsonl``, ``.csv`` or ``.parquet``, with the
category percent-encoded, so that blanks, dots and slashes may be part of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_FIELDS = "review_id bigint, reviewer_id string, product_id string, rating string, review_text string, review_time timestamp"
FIELDS = TEXT_FIELDS.replace("rating string", "rating double")


def file_category(name: Column) -> Column:
    """The category that the name of a file starts with, up to the first dot.

    Spark gives names as parts of a URL, so they are percent-encoded once more.
    """
    return F.url_decode(F.url_decode(F.substring_index(name, ".", 1)))


def category_file_name(category: Column) -> Column:
    """The beginning of the name of a category's files."""
    return F.replace(F.url_encode(category), F.lit("."), F.lit("%2E"))


def read_category_files(spark: SparkSession, folder: str) -> DataFrame:
    """(category, review_id, ..., review_time) of every record in the review files of ``folder``.

    CSV files have a header; quoted fields may hold quotes (doubled), commas and line breaks.
    A rating that is no number is null.
    """
    def files(suffix: str, schema: str):
        return spark.read.schema(schema).option("pathGlobFilter", f"*.{suffix}").option("recursiveFileLookup", "true")

    csv = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "lineSep": "\n", "maxCharsPerColumn": "-1",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parts = [files("jsonl", TEXT_FIELDS).json(folder), files("csv", TEXT_FIELDS).options(**csv).csv(folder),
             files("parquet", FIELDS).parquet(folder)]
    named = [part.select(file_category(F.col("_metadata.file_name")).alias("category"), "*")
             .withColumn("rating", F.col("rating").try_cast("double")) for part in parts]
    return named[0].unionByName(named[1]).unionByName(named[2])
