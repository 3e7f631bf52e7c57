"""Example user functions registered for SQL: scalar, aggregate and table functions.

The scalar and aggregate ones are pandas UDFs (Arrow batches); the table
function is a Python UDTF.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf
from pyspark.sql.types import DoubleType, StringType

_WORD = re.compile(r"[^\W_]+")


@F.pandas_udf(StringType())
def star_label(avg: pd.Series) -> pd.Series:
    """Round a mean rating to whole stars and draw them, e.g. 3.6 -> '****'."""
    return avg.map(lambda x: None if pd.isna(x) else "*" * int(round(x)))


@F.pandas_udf(DoubleType())
def rating_median(r: pd.Series) -> float:
    """Median rating of a group (grouped-aggregate pandas UDF)."""
    return float(r.median()) if len(r) else None


@udtf(returnType="word: string")
class ReviewWords:
    """One row per lower-case word (letters and digits) of a text."""

    def eval(self, text: str | None):
        if text:
            for w in _WORD.findall(text.lower()):
                yield (w,)


def register_review_functions(spark: SparkSession) -> None:
    spark.udf.register("star_label", star_label)
    spark.udf.register("rating_median", rating_median)
    spark.udtf.register("review_words", ReviewWords)
