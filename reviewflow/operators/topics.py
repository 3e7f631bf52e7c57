"""Operators on topic records in the message-source schema.

Input columns: key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp (timestampType is carried along).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions import jsonfields as J
from reviewflow.functions.text import trim_ws
from reviewflow.operators.reviews import rating_in_range

MAX_MESSAGE_BYTES = 209_715_200        # largest message the broker accepts
RETENTION_HOURS = 168                  # age limit of archived messages
RETENTION_BYTES = 1_073_741_824        # byte budget per topic partition
_OFFSET_BLOCK = 1 << 16                # offsets per block for the retention prefix sums


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); rows at one offset are copies."""
    return df.dropDuplicates(["topic", "partition", "offset"])


def size_bytes(df: DataFrame) -> Column:
    """Byte length of key plus value, a null counting 0."""
    return (F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint")


def _payload(df: DataFrame) -> DataFrame:
    """Add the decoded JSON payload ``_v`` and ``decode_ok`` (UTF-8 text holding a JSON object)."""
    text = F.when(F.is_valid_utf8(F.col("value")), F.col("value").cast("string"))
    d = df.withColumn("_text", text).withColumn("_v", J.parse(F.col("_text")))
    return d.withColumn("decode_ok", J.is_object(F.col("_text"), F.col("_v")))


def decode_reviews(df: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Typed review fields of review messages (all, or only ``fields``), plus the topic coordinates."""
    d = _payload(df)
    v = F.col("_v")
    ok = F.col("decode_ok")
    found = dict(
        review_id=F.when(ok, J.get_int(v, "review_id")),
        product_id=F.when(ok, J.get_str(v, "product_id")),
        reviewer_id=F.when(ok, J.get_str(v, "reviewer_id")),
        category=F.when(ok, J.get_str(v, "category")),
        rating=F.when(ok, J.get_number(v, "rating")),
        review_text=F.when(ok, J.get_str(v, "review_text")),
        event_time=F.when(ok, J.get_timestamp_text(v, "event_time")),
    )
    return d.select(
        "partition", "offset", F.col("key").cast("string").alias("msg_key"),
        J.once(decode_ok=ok, **{name: found[name] for name in fields or found}),
        F.col("timestamp").alias("msg_timestamp"),
    )


def review_reject_reason(decoded: DataFrame, need_category: bool = True, need_event_time: bool = False,
                         need_product: bool = False) -> Column:
    """First failing rule of a decoded review message, null when valid."""
    cat = trim_ws(F.col("category"))
    r = F.when(~F.col("decode_ok"), F.lit("undecodable")).when(F.col("review_id").isNull(), F.lit("bad_review_id"))
    if need_product:
        r = r.when(F.col("product_id").isNull(), F.lit("missing_product"))
    if need_category:
        r = r.when(F.col("category").isNull() | (F.length(cat) == 0), F.lit("missing_category"))
    r = r.when(F.col("rating").isNull(), F.lit("bad_rating")).when(~rating_in_range(F.col("rating")), F.lit("out_of_range"))
    if need_event_time:
        r = r.when(F.col("event_time").isNull(), F.lit("bad_event_time"))
    return r


def valid_reviews(decoded: DataFrame, **rules) -> DataFrame:
    """Decoded review messages passing ``review_reject_reason``; category trimmed (null stays null)."""
    return (decoded.filter(review_reject_reason(decoded, **rules).isNull())
                   .withColumn("category", trim_ws(F.col("category"))))


def first_per_key(df: DataFrame, key: str, order: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Per key, the row with the smallest ``order`` tuple (e.g. the first delivery of a message)."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_r")).select(key, "_r.*")


def last_per_key(df: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple."""
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r")).select(key, "_r.*")


def offset_range(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Messages with start <= offset < end of their partition's range.

    ``ranges`` has one row per partition (partition, start, end), so it is
    broadcast; its size is bounded by the topic's partition count.
    """
    j = df.join(F.broadcast(ranges), "partition")
    return j.filter((F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end"))).drop("start", "end")


def encode_reviews(reviews: DataFrame, key_col: str = "product_id", fields: tuple[str, ...] = (),
                   time_fields: tuple[str, ...] = ()) -> DataFrame:
    """Add ``key`` (UTF-8 bytes of ``key_col``) and ``value`` (UTF-8 JSON of ``fields``).

    Nulls are written as JSON null. Timestamps in ``time_fields`` are written as
    ISO-8601 UTC text with microseconds, so decoding gives the value back exactly.
    """
    parts = []
    for f in fields:
        c = F.col(f)
        if f in time_fields:
            c = F.date_format(F.col(f), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        parts.append(c.alias(f))
    value = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    return reviews.withColumn("key", F.encode(F.col(key_col), "UTF-8")).withColumn("value", F.encode(value, "UTF-8"))


def size_guard(df: DataFrame, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Add size_bytes and accepted (size within the broker's message limit)."""
    return df.withColumn("size_bytes", size_bytes(df)).withColumn("accepted", F.col("size_bytes") <= max_bytes)


def retention(df: DataFrame, as_of, hours: int = RETENTION_HOURS, max_bytes: int = RETENTION_BYTES) -> DataFrame:
    """Messages kept by age and by the per-partition byte budget, newest offsets first.

    The running byte sum from the highest offset down is computed in two
    levels so a topic partition never lands in a single task: sums per block
    of offsets (a small table) give each block the bytes of all higher
    blocks, and a window within each block adds the rest.
    """
    aged = df.filter(F.col("timestamp") >= F.lit(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS"))
    aged = aged.withColumn("size_bytes", size_bytes(aged)).withColumn("_blk", F.floor(F.col("offset") / _OFFSET_BLOCK))
    blocks = aged.groupBy("topic", "partition", "_blk").agg(F.sum("size_bytes").alias("_bs"))
    wb = Window.partitionBy("topic", "partition").orderBy(F.col("_blk").desc())
    blocks = blocks.withColumn("_above", F.coalesce(F.sum("_bs").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    wi = Window.partitionBy("topic", "partition", "_blk").orderBy(F.col("offset").desc()).rowsBetween(Window.unboundedPreceding, 0)
    j = aged.join(blocks.select("topic", "partition", "_blk", "_above"), ["topic", "partition", "_blk"])
    j = j.withColumn("_run", F.col("_above") + F.sum("size_bytes").over(wi))
    return j.filter(F.col("_run") <= max_bytes).drop("_blk", "_above", "_run")


def partition_summary(df: DataFrame) -> DataFrame:
    """Per (topic, partition): offsets, messages, gaps, bytes, time range, null keys and values."""
    d = distinct_messages(df).select("topic", "partition", "offset", "timestamp", "key", "value")
    d = d.withColumn("_size", size_bytes(d))
    agg = d.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_messages"), F.sum("_size").alias("n_bytes"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("n_null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"))
    return agg.select("topic", "partition", "first_offset", "last_offset", "n_messages",
                      (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_messages")).alias("n_missing"),
                      F.col("n_bytes").cast("bigint"), "min_ts", "max_ts", "n_null_keys", "n_null_values")


def dedup_redelivered(df: DataFrame) -> DataFrame:
    """One row per group of copies (equal topic, key, value, timestamp): first copy and group size."""
    d = distinct_messages(df).select("topic", "partition", "offset", "key", "value", "timestamp")
    g = d.groupBy("topic", "key", "value", "timestamp").agg(
        F.min(F.struct("partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("n_copies"))
    return g.select("topic", "_first.partition", "_first.offset", "n_copies")


def decode_votes(df: DataFrame) -> DataFrame:
    """Votes with integer vote_id and review_id and a boolean helpful; other messages dropped."""
    d = _payload(df)
    v = F.col("_v")
    out = d.select(
        "partition", "offset", "timestamp",
        J.once(vote_id=J.get_int(v, "vote_id"), review_id=J.get_int(v, "review_id"), voter_id=J.get_str(v, "voter_id"),
               helpful=J.get_bool(v, "helpful"), voted_at=J.get_timestamp_text(v, "voted_at"), decode_ok=F.col("decode_ok")))
    return out.filter(F.col("decode_ok") & F.col("vote_id").isNotNull() & F.col("review_id").isNotNull()
                      & F.col("helpful").isNotNull()).drop("decode_ok")


def vote_counts(votes: DataFrame) -> DataFrame:
    """Per review: helpful and unhelpful votes, distinct voters, last vote time."""
    return votes.groupBy("review_id").agg(
        F.count(F.when(F.col("helpful"), 1)).alias("up_votes"),
        F.count(F.when(~F.col("helpful"), 1)).alias("down_votes"),
        F.count_distinct("voter_id").alias("n_voters"),
        F.max("voted_at").alias("last_vote_at"))


def helpful_share_by_rating(reviews: DataFrame, votes: DataFrame) -> DataFrame:
    """Helpful-vote share per star rating of the reviews that votes point at."""
    j = votes.select("review_id", "helpful").join(reviews.select("review_id", "rating"), "review_id")
    agg = j.groupBy("rating").agg(F.count(F.lit(1)).alias("n_votes"), F.count(F.when(F.col("helpful"), 1)).alias("up_votes"),
                                  F.count_distinct("review_id").alias("n_reviews"))
    return agg.select("rating", "n_votes", "up_votes", (F.col("up_votes") / F.col("n_votes")).alias("share_up"), "n_reviews")
