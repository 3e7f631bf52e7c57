"""Routing of review messages by validity, and topic dumps that can be read back."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from reviewflow.plans.landing import publish_review_files
from reviewflow.operators import topics as T
from reviewflow.sources import topics as topic_io
from reviewflow.streaming.routing import run_validate_route

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Made-up messages: value and the rule it breaks.
VALUES = [
    (b'{"category": "Toys", "rating": 4}', None), (b'{"category": "Toys", "rating": 4}', None), (None, "malformed"),
    (b"\xff\xfe", "malformed"), (b'{"category": "Toys", "rating": 4}]', "malformed"), (b"[1]", "malformed"),
    (b'{"category": " \\t", "rating": 4}', "missing_category"), (b'{"category": 7, "rating": 4}', "missing_category"),
    (b'{"category": "Toys", "rating": "4"}', "bad_rating"), (b'{"category": "Toys"}', "bad_rating"),
    (b'{"category": "Toys", "rating": 5.5}', "out_of_range")]


def messages(spark, rows):
    return spark.createDataFrame([(None if i % 4 == 0 else f"k{i}".encode(), value, topic, i % 3, i, AT, 0)
                                  for i, value, topic in rows], topic_io.TOPIC_SCHEMA)


def test_messages_are_routed_once_even_if_published_twice(spark, tmp_path):
    source, out = str(tmp_path / "topic"), str(tmp_path / "out")
    rows = [(i, value, "reviews") for i, (value, _) in enumerate(VALUES)]
    messages(spark, rows[:6] + rows[:2] + [(90, b"{}", "review-votes")]).coalesce(1).write.mode("append").parquet(source)
    assert run_validate_route(spark, source, out).count() == 6
    messages(spark, rows[6:]).coalesce(1).write.mode("append").parquet(source)
    run_validate_route(spark, source, out)
    # A job that stops after publishing but before saving its progress publishes its last batch again.
    commits = os.path.join(out, "checkpoint", "route", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    found = run_validate_route(spark, source, out).collect()
    assert topic_io.read_dump(spark, os.path.join(out, "routed")).count() == len(VALUES) + 2 + 5
    assert len(found) == len(VALUES)
    for r in found:
        value, reason = VALUES[r["offset"]]
        assert (r["partition"], r["reason"], r["value"]) == (r["offset"] % 3, reason, value and bytearray(value))
        assert r["target_topic"] == ("reviews-valid" if reason is None else "reviews-rejected")
        assert r["key"] == (None if r["offset"] % 4 == 0 else bytearray(f"k{r['offset']}".encode()))


def test_published_files_read_back(spark, tmp_path):
    # Made-up review lines.
    lines = [(f"f{i % 2}", i, f'{{"review_id": {i}, "product_id": "P{i % 5}", "category": "Toys", "rating": {1 + i % 5}, "review_text": "t{i}"}}')
             for i in range(40)]
    topic = str(tmp_path / "topic")
    for part in (lines[:25], lines[25:]):
        frame = spark.createDataFrame(part, "file_name string, line_no long, line string").repartition(3)
        publish_review_files(spark, frame, topic, str(tmp_path / f"rejects-{len(part)}"))
    dump = topic_io.read_dump(spark, topic, "reviews")
    assert dump.groupBy("key").agg(F.count_distinct("partition").alias("n")).where("n > 1").count() == 0
    read = T.valid_reviews(T.decode_reviews(T.distinct_messages(dump))).collect()
    assert sorted((r["review_id"], r["product_id"], r["rating"], r["review_text"]) for r in read) == [
        (i, f"P{i % 5}", 1.0 + i % 5, f"t{i}") for i in range(40)]
