"""From raw documents to a training mix: filter, deduplicate, decontaminate and weigh.

Every stage takes (spark, docs, base) and returns a DataFrame; ``base`` is the folder of the
stored tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewflow.llm.decontamination import without_leaks
from reviewflow.llm.mixing import mixed_documents
from reviewflow.llm.near_duplicates import without_near_duplicates
from reviewflow.llm.repeated_passages import without_repeated_passages
from reviewflow.llm.tables import read, stored
from reviewflow.llm.toxicity import held_out, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return without_toxic(docs, read(spark, base, "labels").where(~held_out()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return without_leaks(docs, read(spark, base, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written before the next reads it."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
