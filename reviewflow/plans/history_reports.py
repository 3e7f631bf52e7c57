"""Job, stage and application reports from listener event logs (table ``job_event_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewflow.operators import history as H
from reviewflow.session import use_utc
from reviewflow.sources.tables import read_table, spread


def _lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, base, "job_event_log"))


def job_history_report(spark: SparkSession, base: str) -> DataFrame:
    return H.job_history(_lines(spark, base))


def app_history_summary(spark: SparkSession, base: str) -> DataFrame:
    return H.app_history(_lines(spark, base))


def stage_history(spark: SparkSession, base: str) -> DataFrame:
    return H.stage_history(_lines(spark, base))
