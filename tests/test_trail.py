"""The block-wise rating trail equals the plain per-product window."""

from reviewflow.operators import analytics as A
from reviewflow.plans import reports


def _rows(df):
    return sorted((r.review_id, r.seq_no, r.prev_rating, round(r.moving_avg, 9), r.running_count) for r in df.collect())


def test_trail_blocks_equal_window(spark, sf):
    reviews = reports._valid(spark, sf)
    assert _rows(A.product_rating_trail(reviews)) == _rows(A.product_rating_trail_window(reviews))


def test_trail_many_reviews_per_day(spark):
    # Made-up reviews: one product with many reviews on one day and single reviews on other days.
    rows = [(i, "p", f"2024-01-0{1 + (i % 3 == 0) * 2} 00:{i // 60:02d}:{i % 60:02d}", float(1 + i % 5)) for i in range(200)]
    rows += [(1000 + i, "q", f"2024-02-{1 + i:02d} 10:00:00", float(1 + (i * 7) % 5)) for i in range(9)]
    df = spark.createDataFrame(rows, "review_id long, product_id string, t string, rating double").selectExpr(
        "review_id", "product_id", "CAST(t AS TIMESTAMP) AS review_time", "rating")
    assert _rows(A.product_rating_trail(df)) == _rows(A.product_rating_trail_window(df))
