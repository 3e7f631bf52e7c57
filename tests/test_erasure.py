"""Erasure of reviewers from stores. All ids and texts are made up for the test."""

import pytest

from reviewflow.operators.erasure import erase_reviewers


def test_rows_that_name_a_reviewer_go_from_every_store(spark, tmp_path):
    lines = spark.createDataFrame([
        (1, '{"reviewer_id": "R.1"}'), (2, '{"broken: R.1'), (2, '{"broken: R.1'), (3, "Rx1"), (4, None), (5, "both R.1 and R%"),
        (6, "r.1"), (7, "kept"), (7, "kept")], "line_no long, `the line` string")
    topic = spark.createDataFrame([
        (bytearray(b"\xff\xfeR.1\x00"), None, "t"), (None, bytearray("é R%".encode()), "t"), (bytearray(b"\xff"), None, "t"), (None, None, None)],
        "key binary, value binary, topic string")
    folder = str(tmp_path / "new")
    report = erase_reviewers(spark, {"lines": lines, "topic": topic}, ["R.1", "R%", "gone", "R%"], folder)
    assert {tuple(r) for r in report.collect()} == {
        ("lines", "R.1", 4, 5), ("lines", "R%", 1, 5), ("lines", "gone", 0, 5),
        ("topic", "R.1", 1, 2), ("topic", "R%", 1, 2), ("topic", "gone", 0, 2)}
    left = spark.read.parquet(f"{folder}/lines.parquet")
    assert left.schema == lines.schema
    assert sorted(r["line_no"] for r in left.collect()) == [3, 4, 6, 7, 7]
    assert lines.count() == 9


def test_empty_ids_are_refused(spark, tmp_path):
    table = spark.createDataFrame([("a",)], "x string")
    for ids in ([], ["a", ""], [None]):
        with pytest.raises(ValueError):
            erase_reviewers(spark, {"t": table}, ids, str(tmp_path / "none"))
