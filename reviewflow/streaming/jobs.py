"""Streaming jobs over topic dumps, warehouse load files and landing files.

Every job reads its source folder as a file stream, keeps progress and state
in ``<out>/checkpoint`` and writes idempotent sinks under ``out``. ``run_*``
processes everything available (``trigger(availableNow=True)``) and returns
the job's current result; calling it again with the same ``out`` resumes from
the checkpoint and neither loses nor repeats input. With a live topic, the
same plans run on ``sources.topics.read_kafka(..., streaming=True)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.functions.text import clean_line, trim_ws
from reviewflow.operators import topics as T
from reviewflow.operators.ranking import top_k_per_group
from reviewflow.operators.ratings import avg_rating_per_category
from reviewflow.operators.reviews import rating_in_range
from reviewflow.session import list_in_few_tasks, use_utc
from reviewflow.sources import topics as topic_io
from reviewflow.sources.files import landing_line_stream, number_lines
from reviewflow.sources.tables import SCHEMAS
from reviewflow.streaming import sinks
from reviewflow.streaming.state import choices_writer, current_result, result_writer

REVIEWS, VOTES = "reviews", "review-votes"


def run_available(stream_writer, out: str, name: str) -> None:
    """Process what has arrived since the last run, with progress in ``<out>/checkpoint/<name>``."""
    q = (stream_writer.option("checkpointLocation", os.path.join(out, "checkpoint", name))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _topic_stream(spark: SparkSession, source: str, topic: str | None, files_per_batch: int = 1) -> DataFrame:
    use_utc(spark)
    return topic_io.read_dump(spark, source, topic, streaming=True, max_files_per_trigger=files_per_batch)


def _records_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    use_utc(spark)
    return (spark.readStream.schema(SCHEMAS["review_records"]).option("maxFilesPerTrigger", str(files_per_batch))
            .parquet(source))


def _names(schema: str) -> list[str]:
    return [field.split(" ")[0] for field in schema.split(", ")]


def _valid_topic_reviews(stream: DataFrame, **rules) -> DataFrame:
    return T.valid_reviews(T.decode_reviews(stream), **rules)


# ---------------------------------------------------------------- averages

TOPIC_RATINGS = "review_id bigint, partition int, offset bigint, category string, rating double"
LOADED_RATINGS = "review_id bigint, ingested_at timestamp, category string, rating double"


def _first_message(rows: DataFrame) -> DataFrame:
    return T.first_per_key(rows, "review_id")


def _latest_load(rows: DataFrame) -> DataFrame:
    return T.last_per_key(rows, "review_id", ("ingested_at",))


def _averages(chosen: DataFrame) -> DataFrame:
    return avg_rating_per_category(chosen.filter(F.col("category").isNotNull()))


def _topic_averages_writer(spark: SparkSession, messages: DataFrame, out: str):
    decoded = T.decode_reviews(messages, ("review_id", "category", "rating"))
    rows = T.valid_reviews(decoded).select(*_names(TOPIC_RATINGS)).filter(F.col("review_id").isNotNull())
    return rows.writeStream.foreachBatch(result_writer(spark, out, TOPIC_RATINGS, _first_message, _averages))


def start_category_averages(spark: SparkSession, messages: DataFrame, out: str):
    """A started query that keeps the averages of a live reviews topic current in ``<out>/current``."""
    return (_topic_averages_writer(spark, messages, out)
            .option("checkpointLocation", os.path.join(out, "checkpoint", "averages")).start())


def run_topic_category_averages(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Average rating per category of the reviews topic, each review_id once (smallest partition, offset)."""
    run_available(_topic_averages_writer(spark, _topic_stream(spark, source, REVIEWS, files_per_batch), out), out, "averages")
    return current_result(spark, out, TOPIC_RATINGS, _first_message, _averages)


def run_warehouse_category_averages(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Average rating per category of warehouse rows arriving in load order; a later load replaces a review."""
    rows = _records_stream(spark, source, files_per_batch)
    cat = trim_ws(F.col("category"))
    ok = rating_in_range(F.col("rating")) & (F.length(cat) > 0)
    rows = rows.filter(F.col("review_id").isNotNull()).select(
        "review_id", "ingested_at", F.when(ok, cat).alias("category"), F.when(ok, F.col("rating")).alias("rating"))
    run_available(rows.writeStream.foreachBatch(result_writer(spark, out, LOADED_RATINGS, _latest_load, _averages)), out, "averages")
    return current_result(spark, out, LOADED_RATINGS, _latest_load, _averages)


# ---------------------------------------------------------------- topic to warehouse

WAREHOUSE_SCHEMA = ("review_id bigint, product_id string, reviewer_id string, category string, rating double, "
                    "review_text string, review_ts timestamp, review_date date, topic_partition int, topic_offset bigint")


def run_topic_to_warehouse(spark: SparkSession, source: str, out: str, table: str = "topic_reviews", files_per_batch: int = 1) -> DataFrame:
    """Valid review messages into a catalog table partitioned by review_date, one row per review_id.

    Invalid messages go to ``<out>/quarantine`` with their reason. The row per
    review_id is the message with the smallest (partition, offset); when a
    smaller one arrives later, the old row is replaced in its partition.
    """
    list_in_few_tasks(spark)
    decoded = T.decode_reviews(_topic_stream(spark, source, REVIEWS, files_per_batch))
    judged = decoded.withColumn("reason", T.review_reject_reason(decoded, need_category=True, need_event_time=True))
    table_path = os.path.join(out, "table")
    set_aside = sinks.batch_log_writer(os.path.join(out, "quarantine"))

    def write(batch: DataFrame, batch_id: int) -> None:
        with sinks.persisted(batch) as kept:
            set_aside(kept.filter(F.col("reason").isNotNull()).select("partition", "offset", "msg_key", "reason", "msg_timestamp"), batch_id)
            valid = kept.filter(F.col("reason").isNull()).select(
                "review_id", F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                "product_id", "reviewer_id", trim_ws(F.col("category")).alias("category"),
                "rating", "review_text", F.col("event_time").alias("review_ts"), F.to_date("event_time").alias("review_date"))
            changes = sinks.smaller_rows(spark, valid, table_path, "review_id", ["topic_partition", "topic_offset"],
                                         "review_date", WAREHOUSE_SCHEMA)
            sinks.merge_partitions(spark, changes, table_path, "review_id", "review_date", WAREHOUSE_SCHEMA)

    run_available(judged.writeStream.foreachBatch(write), out, "table")
    register_table(spark, table, table_path, WAREHOUSE_SCHEMA, "review_date")
    return spark.table(table).select(*_names(WAREHOUSE_SCHEMA))


def register_table(spark: SparkSession, name: str, path: str, schema: str, partition_col: str) -> None:
    """Point a catalog table at a partitioned Parquet folder and pick up its partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet PARTITIONED BY ({partition_col}) LOCATION '{location}'")
    spark.catalog.recoverPartitions(name)


# ---------------------------------------------------------------- keyed upsert from the topic

KEYED_SCHEMA = ("review_id bigint, product_id string, reviewer_id string, category string, rating double, "
                "msg_timestamp timestamp, topic_partition int, topic_offset bigint")


def run_topic_keyed_upsert(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Merge valid review messages into a keyed table: per review_id the greatest (timestamp, partition, offset)."""
    valid = _valid_topic_reviews(_topic_stream(spark, source, REVIEWS, files_per_batch), need_category=False)
    rows = valid.select("review_id", "product_id", "reviewer_id", "category", "rating", "msg_timestamp",
                        F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"))
    table_path = os.path.join(out, "table")

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_keyed(spark, batch, table_path, "review_id", ["msg_timestamp", "topic_partition", "topic_offset"],
                          KEYED_SCHEMA, keep="max")

    run_available(rows.writeStream.foreachBatch(write), out, "table")
    return sinks.read_keyed(spark, table_path, KEYED_SCHEMA)


# ---------------------------------------------------------------- votes

VOTES_SCHEMA = "vote_id bigint, partition int, offset bigint, review_id bigint, voter_id string, helpful boolean, voted_at timestamp"


def _first_vote(votes: DataFrame) -> DataFrame:
    return T.first_per_key(votes, "vote_id")


def _vote_counts(votes: DataFrame) -> DataFrame:
    return T.vote_counts(votes).drop("last_vote_at")


def run_vote_counts(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Per-review helpful and unhelpful votes from the votes topic, each vote_id counted once."""
    votes = T.decode_votes(_topic_stream(spark, source, VOTES, files_per_batch)).select(*_names(VOTES_SCHEMA))
    run_available(votes.writeStream.foreachBatch(result_writer(spark, out, VOTES_SCHEMA, _first_vote, _vote_counts)), out, "votes")
    return current_result(spark, out, VOTES_SCHEMA, _first_vote, _vote_counts)


# ---------------------------------------------------------------- windows and sessions

def _first_loads(spark: SparkSession, rows: DataFrame, values: str, out: str, name: str, delay: str) -> DataFrame:
    """(review_id, ingested_at, review_time, ``values``...) of each review's row with the smallest ingested_at.

    Rows more than ``delay`` behind the greatest review_time of earlier batches are dropped. Each
    batch stores its choices and its greatest review_time under the checkpoint, so no task has to
    load what earlier batches remembered.
    """
    schema = f"review_id bigint, ingested_at timestamp, review_time timestamp, {values}"

    def first_load(loads: DataFrame) -> DataFrame:
        return T.first_per_key(loads, "review_id", ("ingested_at",))

    times = os.path.join(out, "checkpoint", "times")
    remember, note_time = choices_writer(out, first_load), sinks.batch_log_writer(times)

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = sinks.read_batch_log(spark, times, "latest bigint").where(F.col("_batch") < batch_id)
        latest = earlier.agg(F.max("latest")).first()[0]
        note_time(batch.agg(F.max(F.unix_micros("review_time")).alias("latest")), batch_id)
        if latest is not None:
            late = F.col("review_time") < F.timestamp_micros(F.lit(latest)) - F.expr(f"INTERVAL {delay}")
            batch = batch.where(~F.coalesce(late, F.lit(False)))
        remember(batch, batch_id)

    run_available(rows.select(*_names(schema)).writeStream.foreachBatch(write), out, name)
    return current_result(spark, out, schema, first_load, lambda chosen: chosen)


def run_daily_window_ratings(spark: SparkSession, source: str, out: str, delay: str = "120 days", files_per_batch: int = 1) -> DataFrame:
    """Daily tumbling windows per category by review time, late rows behind the watermark dropped.

    A review counts once, with its valid row of smallest ingested_at.
    """
    rows = _records_stream(spark, source, files_per_batch)
    cat = trim_ws(F.col("category"))
    valid = rows.filter(rating_in_range(F.col("rating")) & (F.length(cat) > 0)).withColumn("category", cat)
    agg = (_first_loads(spark, valid, "category string, rating double", out, "windows", delay)
           .groupBy(F.window("review_time", "1 day"), "category")
           .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating")))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "category", "n_reviews", "avg_rating")


def run_reviewer_sessions(spark: SparkSession, source: str, out: str, gap: str = "30 minutes",
                          delay: str = "120 days", files_per_batch: int = 1) -> DataFrame:
    """Session windows of each reviewer's reviews (gap ``gap``), late rows behind the watermark dropped.

    A review counts once, with its row of smallest ingested_at.
    """
    rows = _records_stream(spark, source, files_per_batch)
    agg = (_first_loads(spark, rows, "reviewer_id string, product_id string", out, "sessions", delay)
           .groupBy("reviewer_id", F.session_window("review_time", gap))
           .agg(F.count(F.lit(1)).alias("n_reviews"), F.collect_set("product_id").alias("_products")))
    return agg.select("reviewer_id", F.col("session_window.start").alias("session_start"),
                      F.col("session_window.end").alias("session_end"), "n_reviews",
                      F.size("_products").cast("bigint").alias("n_products"))


def run_hourly_closed_windows(spark: SparkSession, source: str, out: str, delay: str = "1 hour", files_per_batch: int = 1) -> DataFrame:
    """Hourly review counts per category by event time; append mode emits closed windows only."""
    valid = _valid_topic_reviews(_topic_stream(spark, source, REVIEWS, files_per_batch), need_event_time=True)
    agg = (valid.withWatermark("event_time", delay).groupBy(F.window("event_time", "1 hour"), "category")
           .agg(F.count(F.lit(1)).alias("n_reviews")))
    agg = agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     "category", "n_reviews")
    path = os.path.join(out, "windows")
    run_available(agg.writeStream.outputMode("append").format("parquet").option("path", path), out, "windows")
    return spark.read.parquet(path)


DAILY_REVIEWS = "review_id bigint, partition int, offset bigint, product_id string, rating double, event_time timestamp"


def _daily_reviews(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    valid = _valid_topic_reviews(_topic_stream(spark, source, REVIEWS, files_per_batch), need_category=False,
                                 need_event_time=True, need_product=True)
    return valid.select(*_names(DAILY_REVIEWS))


def run_top_products_daily(spark: SparkSession, source: str, out: str, k: int = 3, files_per_batch: int = 1) -> DataFrame:
    """The ``k`` most reviewed products per event day, each review_id once (smallest partition, offset)."""
    def top(reviews: DataFrame) -> DataFrame:
        counts = reviews.groupBy(F.to_date("event_time").alias("day"), "product_id").agg(F.count(F.lit(1)).alias("n_reviews"))
        order = [F.col("n_reviews").desc(), F.col("product_id").asc()]
        return top_k_per_group(counts, ["day"], order, k, salt_on=["product_id"]).select(
            "day", F.col("rank").cast("int"), "product_id", "n_reviews")

    run_available(_daily_reviews(spark, source, files_per_batch).writeStream.foreachBatch(choices_writer(out, _first_message)), out, "counts")
    return current_result(spark, out, DAILY_REVIEWS, _first_message, top)


ALERTS_SCHEMA = "window_start timestamp, product_id string, n_reviews bigint, avg_rating double"


def run_low_rating_alerts(spark: SparkSession, source: str, out: str, min_reviews: int = 5,
                          max_avg: float = 2.0, files_per_batch: int = 1) -> DataFrame:
    """Alerts for (day, product) windows with at least ``min_reviews`` reviews averaging ``max_avg`` or less.

    Each review_id counts once (smallest partition, offset). Every batch appends the
    alerts that are new or have changed to ``<out>/alerts``.
    """
    def low(reviews: DataFrame) -> DataFrame:
        windows = reviews.groupBy(F.window("event_time", "1 day"), "product_id").agg(
            F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"))
        return (windows.filter((F.col("n_reviews") >= min_reviews) & (F.col("avg_rating") <= max_avg))
                .select(F.col("window.start").alias("window_start"), "product_id", "n_reviews", "avg_rating"))

    remember, alert_log = choices_writer(out, _first_message), os.path.join(out, "alerts")
    append = sinks.batch_log_writer(alert_log)

    def write(batch: DataFrame, batch_id: int) -> None:
        remember(batch, batch_id)
        raised = current_result(spark, out, DAILY_REVIEWS, _first_message, low).alias("r")
        known = sinks.latest_per_key(sinks.read_batch_log(spark, alert_log, ALERTS_SCHEMA).where(F.col("_batch") < batch_id),
                                     ["window_start", "product_id"]).alias("k")
        # Averages can differ in the last digits with the order of summing.
        same = F.expr("""r.window_start = k.window_start AND r.product_id = k.product_id AND r.n_reviews = k.n_reviews
                         AND abs(r.avg_rating - k.avg_rating) < 1e-9""")
        append(raised.join(known, same, "left_anti"), batch_id)

    run_available(_daily_reviews(spark, source, files_per_batch).writeStream.foreachBatch(write), out, "windows")
    return current_result(spark, out, DAILY_REVIEWS, _first_message, low)


# ---------------------------------------------------------------- dedup, enrichment, joins, ingest

def run_dedup_messages(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Each distinct (topic, key, value, timestamp) passed on once; no watermark, so nothing is late."""
    stream = _topic_stream(spark, source, None, files_per_batch)
    # The state remembers digests, not whole messages.
    digests = stream.withColumns({"_key": F.unhex(F.sha2("key", 256)), "_value": F.unhex(F.sha2("value", 256))})
    distinct = digests.dropDuplicates(["topic", "_key", "_value", "timestamp"]).select("topic", "key", "value", "timestamp")
    path = os.path.join(out, "messages")
    run_available(distinct.writeStream.format("parquet").option("path", path), out, "messages")
    return spark.read.parquet(path)


def run_enrich_products(spark: SparkSession, source: str, products: DataFrame, out: str, files_per_batch: int = 1) -> DataFrame:
    """Review messages joined with the static product table as they arrive.

    Copies at one (partition, offset) that come in different batches are taken once on reading.
    """
    valid = _valid_topic_reviews(_topic_stream(spark, source, REVIEWS, files_per_batch), need_category=False, need_product=True)
    dim = products.select("product_id", "brand", "main_category", "price")
    joined = valid.join(dim, "product_id", "inner").select(
        "partition", "offset", "review_id", "product_id", "rating", "brand", "main_category", "price")
    path = os.path.join(out, "enriched")
    run_available(joined.writeStream.format("parquet").option("path", path), out, "enriched")
    return spark.read.parquet(path).dropDuplicates(["partition", "offset"])


REVIEW_TIMES = "review_id bigint, partition int, offset bigint, rating double, event_time timestamp"
VOTE_TIMES = "vote_id bigint, partition int, offset bigint, review_id bigint, helpful boolean, voted_at timestamp"


def run_review_vote_join(spark: SparkSession, source: str, out: str, within: str = "30 days", files_per_batch: int = 1) -> DataFrame:
    """Votes paired with their review when cast within ``within`` after it, whichever of the two comes first.

    Each review_id and vote_id counts once (smallest partition, offset). Every batch
    remembers its reviews and votes and brings the table ``<out>/pairs`` up to date.
    """
    def first_vote(votes: DataFrame) -> DataFrame:
        return T.first_per_key(votes, "vote_id")

    reviews_out, votes_out, path = (os.path.join(out, name) for name in ("reviews", "votes", "pairs"))
    remember_reviews, remember_votes = choices_writer(reviews_out, _first_message), choices_writer(votes_out, first_vote)

    def write(batch: DataFrame, batch_id: int) -> None:
        reviews = _valid_topic_reviews(batch.filter(F.col("topic") == REVIEWS), need_category=False, need_event_time=True)
        votes = T.decode_votes(batch.filter(F.col("topic") == VOTES)).filter(F.col("voted_at").isNotNull())
        remember_reviews(reviews.select(*_names(REVIEW_TIMES)), batch_id)
        remember_votes(votes.select(*_names(VOTE_TIMES)), batch_id)
        seen = current_result(spark, reviews_out, REVIEW_TIMES, _first_message, lambda r: r.select("review_id", "rating", "event_time"))
        cast = current_result(spark, votes_out, VOTE_TIMES, first_vote, lambda v: v.drop("partition", "offset"))
        in_time = (F.col("voted_at") >= F.col("event_time")) & (F.col("voted_at") <= F.col("event_time") + F.expr(f"INTERVAL {within}"))
        cast.join(seen, "review_id").filter(in_time).select(
            "vote_id", "review_id", "rating", "helpful", "event_time", "voted_at",
            ((F.unix_micros("voted_at") - F.unix_micros("event_time")) / 3_600_000_000.0).alias("lag_hours"),
        ).write.mode("overwrite").parquet(path)

    run_available(_topic_stream(spark, source, None, files_per_batch).writeStream.foreachBatch(write), out, "pairs")
    return spark.read.parquet(path)


def run_file_ingest(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Append the non-blank lines of newly arrived landing files to a table, each file exactly once."""
    use_utc(spark)

    def cleaned(lines: DataFrame) -> DataFrame:
        return number_lines(lines).withColumn("line", clean_line(F.col("line"))).filter(F.length("line") > 0)

    path = os.path.join(out, "lines")
    lines = landing_line_stream(spark, landing, max_files_per_trigger=1000)
    run_available(lines.writeStream.foreachBatch(sinks.batch_log_writer(path, cleaned)), out, "lines")
    return sinks.read_batch_log(spark, path, "file_name string, line_no bigint, line string").drop("_batch")
