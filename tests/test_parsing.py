"""Raw-line parsing and validation on hand-made lines, including odd ones."""

from reviewflow.operators import reviews as R

# Made-up review lines for the test: valid, quoted ratings, broken JSON, odd categories.
LINES = [
    ("f1", 1, '﻿{"review_id": 1, "category": "Audio Gear", "rating": 4, "helpful": [2, 3], "review_time": 1700000000}\r'),
    ("f1", 2, '   \t\r'),
    ("f1", 3, '{"review_id": 2, "category": " Kitchenware\\t", "rating": " 4 "}'),
    ("f1", 4, '{"review_id": 3, "category": "Kitchenware", "rating": "NaN"}'),
    ("f1", 5, '{broken'),
    ("f1", 6, '[1,2,3]'),
    ("f1", 7, '{"review_id": "4", "category": "", "rating": 3}'),
    ("f1", 8, '{"review_id": 5, "category": "Camping", "rating": "five"}'),
    ("f1", 9, '{"review_id": 6, "category": "Camping", "rating": 9}'),
    ("f1", 10, '{"rating": 3, "review_id": 7, "category": "Home D\\u00e9cor", "extra": {"a": [1]}}'),
    ("f1", 11, '{"review_id": 8, "category": "Camping", "rating": null}'),
    ("f1", 12, '{"review_id": 9, "category": "Camping", "rating": 4.5, "verified": "true"}'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_parse_types(spark):
    rows = {r.line_no: r for r in R.parse_review_lines(_lines(spark)).collect()}
    assert 2 not in rows                      # blank after cleaning: no row
    assert rows[1].is_object and rows[1].review_id == 1 and rows[1].rating == 4.0
    assert (rows[1].helpful_votes, rows[1].total_votes) == (2, 3)
    assert rows[1].review_time.year == 2023
    assert rows[3].rating == 4.0 and rows[3].category == " Kitchenware\t"   # not trimmed when parsing
    assert rows[5].is_object is False and rows[5].review_id is None
    assert rows[6].is_object is False
    assert rows[7].review_id is None          # quoted id is not an integer number
    assert rows[8].rating is None
    assert rows[10].category == "Home Décor"
    assert rows[12].verified is None and rows[12].rating == 4.5


def test_validate_first_reason(spark):
    out = R.validate_reviews(R.parse_review_lines(_lines(spark)))
    got = {r.line_no: (r.reason, r.category, r.rating) for r in out.collect()}
    assert got[1] == (None, "Audio Gear", 4.0)
    assert got[3] == (None, "Kitchenware", 4.0)
    assert got[4][0] == "out_of_range"
    assert got[5][0] == "malformed" and got[6][0] == "malformed"
    assert got[7][0] == "missing_category"
    assert got[8][0] == "bad_rating" and got[11][0] == "bad_rating"
    assert got[9][0] == "out_of_range"
    assert got[10] == (None, "Home Décor", 3.0)


def test_reject_summary_shares_add_up(spark):
    rows = R.reject_summary(_lines(spark)).collect()
    by = {r.reason: r for r in rows}
    assert by["blank"].n_lines == 1
    assert sum(r.n_lines for r in rows) == len(LINES)
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-12


def test_latest_versions_and_validity(spark):
    # Made-up warehouse rows: an edit, an exact repeat, a NaN rating and a blank category.
    rows = [
        (1, "p", "r1", " A ", 5.0, "2024-01-01 00:00:00"), (1, "p", "r1", "B", 2.0, "2024-02-01 00:00:00"),
        (2, "p", "r2", "A", 4.0, "2024-01-01 00:00:00"), (2, "p", "r2", "A", 4.0, "2024-01-01 00:00:00"),
        (3, "q", "r3", "A", float("nan"), "2024-01-01 00:00:00"), (4, "q", "r4", "\t", 3.0, "2024-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "review_id long, product_id string, reviewer_id string, category string, "
                                     "rating double, ingested_at string").selectExpr(
        "*", "CAST(ingested_at AS TIMESTAMP) AS ts").drop("ingested_at").withColumnRenamed("ts", "ingested_at")
    df = df.selectExpr("*", "CAST(NULL AS BOOLEAN) AS verified", "ingested_at AS review_time")
    cur = {r.review_id: r for r in R.latest_versions(df, with_counts=True).collect()}
    assert cur[1].category == "B" and cur[1].n_versions == 2 and cur[2].n_rows == 2 and cur[2].n_versions == 1
    valid = {r.review_id: r.category for r in R.current_valid_reviews(df).collect()}
    assert valid == {1: "B", 2: "A"}
