"""The most frequent words of each star."""

from reviewflow.operators.analytics import review_term_counts


def test_tokens_are_brought_together_by_star_and_not_by_review(spark):
    rows = [(1, 5.0, "Good, good box"), (2, 5.0, "good"), (3, 4.5, "box"), (4, 4.0, None), (5, 1.0, " .. ")]
    found = review_term_counts(spark.createDataFrame(rows, "review_id long, rating double, review_text string"))
    assert sorted(map(tuple, found.collect())) == [(4, 1, "box", 1, 1), (5, 1, "good", 3, 2), (5, 2, "box", 1, 1)]
    assert "hashpartitioning(review_id" not in found._jdf.queryExecution().toString()
    assert "review_id" not in found._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
