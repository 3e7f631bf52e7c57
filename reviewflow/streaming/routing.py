"""Sort the messages of the reviews topic into a topic of valid reviews and one of rejects."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.functions import jsonfields as J
from reviewflow.operators.reviews import reject_reason
from reviewflow.session import use_utc
from reviewflow.sources import topics as topic_io
from reviewflow.streaming.jobs import REVIEWS, run_available

VALID, REJECTED = "reviews-valid", "reviews-rejected"


def routed(messages: DataFrame) -> DataFrame:
    """Messages to publish: key and value as they came, the target ``topic``, and ``headers``.

    The headers name the source partition and offset, as text, and the first failing rule of
    a reject. Messages published twice can be told by them.
    """
    text = F.when(F.is_valid_utf8("value"), F.col("value").cast("string"))
    parsed = messages.withColumn("_text", text).withColumn("_json", J.parse(F.col("_text")))
    fields = parsed.select("key", "value", "partition", "offset", J.is_object(F.col("_text"), F.col("_json")).alias("_object"),
                           J.get_str(F.col("_json"), "category").alias("_category"), J.get_number(F.col("_json"), "rating").alias("_rating"))
    judged = fields.withColumn("reason", reject_reason(F.col("_object"), F.col("_category"), F.col("_rating")))
    headers = F.array(*(F.struct(F.lit(name).alias("key"), F.encode(F.col(column).cast("string"), "UTF-8").alias("value"))
                        for name, column in [("source-partition", "partition"), ("source-offset", "offset"), ("reason", "reason")]))
    return judged.select("key", "value", F.when(F.col("reason").isNull(), VALID).otherwise(REJECTED).alias("topic"),
                         headers.alias("headers"))


def run_validate_route(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Route what has arrived in the topic dump ``source`` to a dump of both target topics under ``out``.

    A batch that is cut off before its progress is saved is published again after a
    restart, as by a live topic; ``routed_messages`` takes each source message once.
    """
    use_utc(spark)
    messages = topic_io.read_dump(spark, source, REVIEWS, streaming=True, max_files_per_trigger=files_per_batch)
    target = os.path.join(out, "routed")

    def publish(batch: DataFrame, batch_id: int) -> None:
        topic_io.write_dump(batch, target)

    run_available(routed(messages).writeStream.foreachBatch(publish), out, "route")
    return routed_messages(topic_io.read_dump(spark, target, headers=True))


def routed_messages(published: DataFrame) -> DataFrame:
    """What the target topics hold, one row for each source message (partition, offset)."""
    found = published.withColumn("_headers", F.map_from_entries("headers"))

    def header(name: str):
        return F.col("_headers")[name].cast("string")

    return found.select(header("source-partition").cast("int").alias("partition"), header("source-offset").cast("bigint").alias("offset"),
                        F.col("topic").alias("target_topic"), header("reason").alias("reason"), "key", "value"
                        ).dropDuplicates(["partition", "offset"])
