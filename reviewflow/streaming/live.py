"""Run the topic jobs against a live broker: ``spark-submit reviewflow/streaming/live.py``.

No arguments are needed. The session setting ``spark.reviewflow.servers`` names the
brokers. Progress is kept under ``spark.reviewflow.out``, which must be shared storage.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from reviewflow.session import build_session, use_utc
from reviewflow.sources import topics as topic_io
from reviewflow.streaming.jobs import REVIEWS, start_category_averages
from reviewflow.streaming.routing import routed

SERVERS = "kafka:9092"


def start(spark: SparkSession, servers: str, out: str) -> list:
    """Start both jobs on the reviews topic: running category averages, and routing by validity."""
    use_utc(spark)
    messages = topic_io.read_kafka(spark, servers, REVIEWS, streaming=True)
    return [start_category_averages(spark, messages, out),
            topic_io.write_kafka_stream(routed(messages), servers, os.path.join(out, "checkpoint", "route"))]


def main() -> None:
    spark = SparkSession.getActiveSession() or build_session(master=os.environ.get("MASTER", "local[*]"))
    start(spark, spark.conf.get("spark.reviewflow.servers", SERVERS), spark.conf.get("spark.reviewflow.out"))
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
