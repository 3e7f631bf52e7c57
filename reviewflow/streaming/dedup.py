"""Remove messages redelivered within a stated delay, and forget them afterwards."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.session import path_exists, use_utc
from reviewflow.sources import topics as topic_io
from reviewflow.streaming.jobs import run_available

REMEMBERED = "digest string, last timestamp"


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` unless an earlier attempt has done so, and read it back.

    The rows are written beside it and renamed, so a folder of this name is complete.
    """
    spark = df.sparkSession
    if not path_exists(spark, folder):
        parent, name = os.path.split(folder)
        staging = os.path.join(parent, f"_{name}-{uuid.uuid4().hex}")
        df.write.parquet(staging)
        source, target = (spark._jvm.org.apache.hadoop.fs.Path(path) for path in (staging, folder))
        source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, target)
    return spark.read.schema(df.schema).parquet(folder)


def digest(*columns: str):
    """A hash of some columns that tells null from empty."""
    return F.sha2(F.concat_ws(" ", *(F.coalesce(F.sha2(F.col(c).cast("binary"), 256), F.lit("-")) for c in columns)), 256)


def passed_messages(batch: DataFrame, remembered: DataFrame, hours: int) -> DataFrame:
    """The messages of ``batch`` that pass, with their ``digest``.

    Of copies, equal in topic, key and value, one passes if it comes more than ``hours``
    after the copy that passed last, be it in this batch or among ``remembered``.
    """
    copies = batch.groupBy(digest("topic", "key", "value").alias("digest")).agg(
        F.first(F.struct("topic", "key", "value")).alias("message"), F.sort_array(F.collect_set("timestamp")).alias("times"))
    times = F.expr(f"""aggregate(times, named_struct('last', last, 'passed', CAST(array() AS array<timestamp>)),
        (a, t) -> IF(a.last IS NULL OR t > a.last + INTERVAL {int(hours)} HOURS,
                     named_struct('last', t, 'passed', concat(a.passed, array(t))), a)).passed""")
    return copies.join(remembered, "digest", "left").select("message.*", F.explode(times).alias("timestamp"), "digest")


def run_dedup_within_delay(spark: SparkSession, source: str, out: str, hours: int = 168, files_per_batch: int = 1) -> DataFrame:
    """Pass on each message of the topic dump ``source`` unless a copy has passed within ``hours`` before it.

    Messages arrive in order of their timestamps. Each batch reads what the batch before it
    remembered (a hash and a time per message), appends the messages that pass to
    ``<out>/messages`` and stores what to remember next, without anything older than the
    delay. A batch that is repeated after a restart finds its output written.
    """
    use_utc(spark)
    state, messages = os.path.join(out, "checkpoint", "remembered"), os.path.join(out, "messages")
    spent: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        before, after = (os.path.join(state, str(n)) for n in (batch_id - 1, batch_id))
        known = spark.read.schema(REMEMBERED)
        known = known.parquet(before) if batch_id else spark.createDataFrame([], REMEMBERED)
        passed = write_once(passed_messages(batch, known, hours), os.path.join(messages, f"batch={batch_id}"))
        now = batch.agg(F.max("timestamp").alias("now"))
        latest = known.union(passed.select("digest", "timestamp")).groupBy("digest").agg(F.max("last").alias("last"))
        write_once(latest.join(F.broadcast(now), F.expr(f"now IS NULL OR last >= now - INTERVAL {int(hours)} HOURS")).drop("now"), after)
        # The state before the last one is not needed for a restart; only folders of this run are removed.
        spent.append(after)
        if len(spent) > 2:
            path = spark._jvm.org.apache.hadoop.fs.Path(spent.pop(0))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    stream = topic_io.read_dump(spark, source, streaming=True, max_files_per_trigger=files_per_batch).select("topic", "key", "value", "timestamp")
    run_available(stream.writeStream.foreachBatch(write), out, "dedup")
    return spark.read.parquet(messages).select("topic", "key", "value", "timestamp")
