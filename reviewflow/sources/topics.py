"""Topic sources and sinks.

A live topic is read and written with Spark's Kafka connector
(``format("kafka")``, which needs the spark-sql-kafka package on the
classpath). A topic dump is a Parquet dataset in the same schema as the
connector's rows, read as a batch or as a file stream.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.session import path_exists, stored
from reviewflow.sources.tables import SCHEMAS

TOPIC_SCHEMA = SCHEMAS["topic_messages"]
HEADERS_SCHEMA = "headers array<struct<key: string, value: binary>>"
TOPIC_PARTITIONS = 3


def read_kafka(spark: SparkSession, servers: str, topics: str, streaming: bool = False,
               starting_offsets: dict | str = "earliest", ending_offsets: dict | str | None = None,
               max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Read topics from brokers; offsets are ``{"topic": {"0": start, ...}}`` maps or keywords."""
    reader = spark.readStream if streaming else spark.read
    r = (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics)
         .option("startingOffsets", starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets)))
    if ending_offsets is not None and not streaming:
        r = r.option("endingOffsets", ending_offsets if isinstance(ending_offsets, str) else json.dumps(ending_offsets))
    if max_offsets_per_trigger and streaming:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        r = r.option("minPartitions", str(min_partitions))
    return r.load()


def read_dump(spark: SparkSession, path: str, topic: str | None = None, streaming: bool = False,
              max_files_per_trigger: int | None = None, headers: bool = False) -> DataFrame:
    """Read a topic dump (Parquet in the connector's schema), optionally one topic, as batch or stream."""
    schema = f"{TOPIC_SCHEMA}, {HEADERS_SCHEMA}" if headers else TOPIC_SCHEMA
    if streaming:
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = r.parquet(path)
    else:
        df = spark.read.schema(schema).parquet(path)
    return df.filter(F.col("topic") == topic) if topic else df


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish key/value rows to a topic (at-least-once; the broker assigns partitions and offsets)."""
    (df.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
       .option("topic", topic).save())


def write_kafka_stream(df: DataFrame, servers: str, checkpoint: str):
    """A started query that publishes a stream of key, value, topic and headers (at-least-once)."""
    return (df.select("key", "value", "topic", "headers").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("checkpointLocation", checkpoint).start())


def write_dump(df: DataFrame, path: str, topic: str | None = None, partitions: int = TOPIC_PARTITIONS) -> None:
    """Append messages (key, value and, if there, headers) to a topic dump, in the connector's schema.

    They go to ``topic`` or to the topic that their own column names. Equal keys share a
    partition. Offsets go on from the highest in the dump; one numbering serves all
    partitions, so they rise with gaps, and rows are numbered where they lie.
    """
    spark = df.sparkSession
    headers = F.col("headers") if "headers" in df.columns else F.lit(None).cast("array<struct<key: string, value: binary>>")
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = df.select("key", "value", (F.lit(topic) if topic else F.col("topic")).alias("topic"), headers.alias("headers"),
                     F.spark_partition_id().alias("_task"), place.alias("_place"))
    rows = stored(rows, "outbox")
    first = 0
    if path_exists(spark, path):
        first = (spark.read.schema(TOPIC_SCHEMA).parquet(path).agg(F.max("offset")).first()[0] or 0) + 1
    # One row for each task that wrote messages.
    starts = rows.groupBy("_task").agg(F.count("*").alias("_n")).select(
        "_task", F.expr("sum(_n) OVER (ORDER BY _task) - _n").alias("_start"))
    spread = F.when(F.col("key").isNull(), F.col("_place")).otherwise(F.xxhash64("key"))
    out = rows.join(F.broadcast(starts), "_task").select(
        "key", "value", "topic", F.pmod(spread, F.lit(partitions)).cast("int").alias("partition"),
        (F.col("_start") + F.col("_place") + first).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), "headers")
    out.write.mode("append").parquet(path)
