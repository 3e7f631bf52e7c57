"""Erase reviewers on request from every store that may name them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewflow.operators.erasure import erase_reviewers
from reviewflow.session import fresh_dir
from reviewflow.sources.tables import table_path

# The warehouse, the raw files, the topic dump and the keyed store.
STORES = ("review_records", "review_lines", "topic_messages", "review_cells")
REQUESTS = ("A00000000009IX", "A2EM8044MZEHQM", "A4T8G0899YSPYB", "A%")


def reviewer_erasure_job(spark: SparkSession, base: str, reviewer_ids: Sequence[str] = REQUESTS,
                         folder: str | None = None) -> DataFrame:
    """Write all stores anew under ``folder`` without the rows that name a requested reviewer.

    Returns the rows erased and left per store and reviewer. The new folder has the layout of
    ``base``, so every report can run on it.
    """
    # With the columns that the files have, so that none is lost.
    tables = {name: spark.read.parquet(table_path(base, name)) for name in STORES}
    return erase_reviewers(spark, tables, reviewer_ids, folder or fresh_dir(spark, "after-erasure"))
