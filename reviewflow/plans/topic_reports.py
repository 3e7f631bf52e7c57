"""Batch reports over a topic dump (table ``topic_messages``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.operators import reviews as R
from reviewflow.operators import topics as T
from reviewflow.session import fresh_dir, use_utc
from reviewflow.sources.tables import read_table

REVIEWS_TOPIC = "reviews"
VOTES_TOPIC = "review-votes"


def _messages(spark: SparkSession, base: str, topic: str | None = None) -> DataFrame:
    use_utc(spark)
    df = read_table(spark, base, "topic_messages")
    return df.filter(F.col("topic") == topic) if topic else df


def decoded_reviews(spark: SparkSession, base: str) -> DataFrame:
    return T.decode_reviews(T.distinct_messages(_messages(spark, base, REVIEWS_TOPIC)))


def first_valid_reviews(spark: SparkSession, base: str, **rules) -> DataFrame:
    """Valid review messages, one per review_id (its smallest partition and offset)."""
    return T.first_per_key(T.valid_reviews(decoded_reviews(spark, base), **rules), "review_id")


def unique_votes(spark: SparkSession, base: str) -> DataFrame:
    """Votes, one per vote_id (its smallest partition and offset)."""
    return T.first_per_key(T.decode_votes(_messages(spark, base, VOTES_TOPIC)), "vote_id")


def topic_decode_reviews(spark: SparkSession, base: str) -> DataFrame:
    return decoded_reviews(spark, base)


def topic_offset_range_read(spark: SparkSession, base: str, skip: int = 100, length: int = 100) -> DataFrame:
    """Offsets [first + skip, first + skip + length) of every partition of the reviews topic."""
    msgs = _messages(spark, base, REVIEWS_TOPIC)
    ranges = msgs.groupBy("partition").agg((F.min("offset") + skip).alias("start"))
    ranges = ranges.withColumn("end", F.col("start") + length)
    return T.distinct_messages(T.offset_range(msgs, ranges)).select("partition", "offset", "key", "value", "timestamp")


def topic_encode_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Current valid warehouse reviews as keyed JSON messages for the reviews topic."""
    use_utc(spark)
    recs = read_table(spark, base, "review_records").select(
        "review_id", "product_id", "reviewer_id", "category", "rating", "review_text", "review_time", "ingested_at")
    cur = R.latest_versions(recs).withColumn("category", R.trim_ws(F.col("category")))
    valid = cur.filter(R.rating_in_range(F.col("rating")) & (F.length("category") > 0))
    enc = T.encode_reviews(valid, "product_id", ("review_id", "product_id", "reviewer_id", "category", "rating",
                                                 "review_text", "review_time"), time_fields=("review_time",))
    return enc.select("review_id", "key", "value")


def size_guard(spark: SparkSession, base: str, max_bytes: int = T.MAX_MESSAGE_BYTES,
               rejects_path: str | None = None) -> DataFrame:
    """Mark every distinct message accepted or rejected; rejected messages are written to a rejects table."""
    marked = T.size_guard(T.distinct_messages(_messages(spark, base)), max_bytes)
    target = rejects_path or fresh_dir(spark, "topic-rejects")
    marked.filter(~F.col("accepted")).write.mode("append").parquet(target)
    return marked.select("topic", "partition", "offset", "size_bytes", "accepted")


def topic_size_guard(spark: SparkSession, base: str) -> DataFrame:
    return size_guard(spark, base, max_bytes=16384)


def topic_retention(spark: SparkSession, base: str) -> DataFrame:
    as_of = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    kept = T.retention(T.distinct_messages(_messages(spark, base)), as_of)
    return kept.select("topic", "partition", "offset", "timestamp", "size_bytes")


def topic_summary(spark: SparkSession, base: str) -> DataFrame:
    return T.partition_summary(_messages(spark, base))


def topic_dedup_redelivered(spark: SparkSession, base: str) -> DataFrame:
    return T.dedup_redelivered(_messages(spark, base))


def review_vote_counts(spark: SparkSession, base: str) -> DataFrame:
    return T.vote_counts(unique_votes(spark, base))


def helpful_vote_share_by_rating(spark: SparkSession, base: str) -> DataFrame:
    reviews = first_valid_reviews(spark, base, need_category=False)
    return T.helpful_share_by_rating(reviews, unique_votes(spark, base))
