"""Topic operators against brute-force versions on the stored dump and on hand-made messages."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from reviewflow.operators import topics as T
from reviewflow.plans import topic_reports
from reviewflow.sources.tables import read_table

UTC = dt.timezone.utc


def _msgs(spark, rows):
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def test_retention_matches_brute_force(spark, sf):
    msgs = T.distinct_messages(read_table(spark, sf, "topic_messages"))
    as_of = dt.datetime(2024, 7, 1, tzinfo=UTC)
    budget = 20000
    got = {(r.topic, r.partition, r.offset) for r in T.retention(msgs, as_of, hours=24 * 60, max_bytes=budget).collect()}
    pdf = msgs.select("topic", "partition", "offset", "timestamp", T.size_bytes(msgs).alias("size")).toPandas()
    cutoff = pd.Timestamp(as_of.replace(tzinfo=None)) - pd.Timedelta(hours=24 * 60)
    pdf = pdf[pd.to_datetime(pdf["timestamp"]).dt.tz_localize(None) >= cutoff]
    want = set()
    for (topic, part), g in pdf.groupby(["topic", "partition"]):
        run = 0
        for r in g.sort_values("offset", ascending=False).itertuples():
            run += r.size
            if run <= budget:
                want.add((topic, part, r.offset))
    assert got == want and len(want) > 0


def test_dedup_and_summary_on_odd_messages(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Made-up messages for the test.
    rows = [
        (b"k", b"v", "t", 0, 0, ts, 0), (b"k", b"v", "t", 0, 0, ts, 0),   # repeated at one offset
        (b"k", b"v", "t", 0, 2, ts, 0),                                   # producer retry after a gap
        (None, b"v", "t", 1, 5, ts, 0), (None, b"v", "t", 1, 6, ts, 0),   # null keys are equal
        (b"k", None, "t", 1, 7, ts, 0),
    ]
    df = _msgs(spark, rows)
    d = {(r.partition, r.offset): r.n_copies for r in T.dedup_redelivered(df).collect()}
    assert d == {(0, 0): 2, (1, 5): 2, (1, 7): 1}
    s = {r.partition: r for r in T.partition_summary(df).collect()}
    assert (s[0].n_messages, s[0].n_missing, s[0].n_bytes) == (2, 1, 4)
    assert (s[1].n_null_keys, s[1].n_null_values, s[1].n_missing) == (2, 1, 0)


def test_decode_strict_types(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Made-up payloads for the test, including bytes that are not UTF-8.
    vals = [b'{"review_id": 1, "rating": "4", "category": "A", "event_time": "2024-01-02T03:04:05.678Z"}',
            b'\xff\xfe', b'null', b'{"review_id": 2, "rating": 4.5}']
    df = _msgs(spark, [(b"p", v, "reviews", 0, i, ts, 0) for i, v in enumerate(vals)])
    got = {r.offset: r for r in T.decode_reviews(df).collect()}
    assert got[0].decode_ok and got[0].rating is None and got[0].event_time.microsecond == 678000
    assert got[1].decode_ok is False and got[2].decode_ok is False
    assert got[3].rating == 4.5


def test_encode_round_trip(spark, sf):
    enc = topic_reports.topic_encode_reviews(spark, sf)
    back = enc.select("review_id", F.from_json(F.col("value").cast("string"),
                                               "review_id bigint, review_time timestamp").alias("j"))
    bad = back.filter((F.col("j.review_id") != F.col("review_id")) | F.col("j.review_time").isNull())
    assert bad.count() == 0


def test_messages_are_parsed_once(spark):
    # A made-up message for the test.
    messages = _msgs(spark, [(b"k", b'{"review_id": 1, "category": "Books", "rating": 4}', "reviews", 0, 1, None, 0)]).repartition(1)
    valid = T.valid_reviews(T.decode_reviews(messages))
    assert [(r["review_id"], r["category"], r["rating"]) for r in valid.collect()] == [(1, "Books", 4.0)]
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    # Once to tell whether the text is one value, and once for that value.
    print(plan)
    assert 1 <= plan.lower().count("parsejson") <= 2


def test_decoding_some_fields_gives_the_same_values(spark, sf):
    messages = read_table(spark, sf, "topic_messages").where("topic = 'reviews'")
    some = T.decode_reviews(messages, ("review_id", "rating"))
    assert some.columns == ["partition", "offset", "msg_key", "decode_ok", "review_id", "rating", "msg_timestamp"]
    every = T.decode_reviews(messages).select(some.columns)
    assert some.exceptAll(every).count() == 0 and some.count() == every.count()
