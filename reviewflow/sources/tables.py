"""Stored tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Fixed schemas of the stored tables, so no scan has to infer them.
SCHEMAS = {
    "category_tree": "category_id int, parent_id int, name string, level int",
    "products": ("product_id string, title string, brand string, main_category string, "
                 "category_id int, category_path array<string>, price double, "
                 "listed_at timestamp, details string"),
    "review_records": ("review_id bigint, product_id string, reviewer_id string, "
                       "reviewer_name string, category string, rating double, "
                       "helpful array<bigint>, verified boolean, summary string, "
                       "review_text string, review_time timestamp, ingested_at timestamp, "
                       "source_file string"),
    "review_lines": "file_name string, line_no bigint, line string",
    "topic_messages": ("key binary, value binary, topic string, partition int, offset bigint, "
                       "timestamp timestamp, timestampType int"),
    "review_cells": ("row_key string, family string, qualifier string, cell_ts timestamp, "
                     "seq bigint, op string, value string"),
    "job_event_log": "app_id string, line_no bigint, line string",
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when a scan gives fewer partitions than there are cores.

    Parsing raw text is CPU-bound; a few large files would otherwise be parsed
    by a few tasks. On large inputs the scan already has enough splits and
    nothing is added.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
