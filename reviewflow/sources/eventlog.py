"""Spark listener event logs, one JSON event per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.functions.jsonfields import is_object, parse

# The fields the history reports use; everything else in an event is ignored.
EVENT_SCHEMA = (
    "Event string, `App Name` string, Timestamp bigint, `Job ID` bigint, `Submission Time` bigint, "
    "`Completion Time` bigint, `Stage IDs` array<bigint>, `Job Result` struct<Result: string>, "
    "`Stage Info` struct<`Stage ID`: bigint, `Stage Attempt ID`: int, `Number of Tasks`: int, "
    "`Submission Time`: bigint, `Completion Time`: bigint, `Failure Reason`: string>, _corrupt string"
)


def parse_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse event lines with a fixed schema; ``valid`` is false for lines that are not JSON objects."""
    ev = F.from_json(F.col(line_col), EVENT_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    out = lines.withColumn("_e", ev)
    valid = F.col("_e").isNotNull() & F.col("_e._corrupt").isNull() & is_object(F.col(line_col), parse(F.col(line_col)))
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def read_event_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read raw event-log files as (app_id, line_no, line); app_id is the file name."""
    raw = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("app_id"))
    return raw.withColumn("line_no", F.monotonically_increasing_id())
