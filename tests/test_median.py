from reviewflow.operators.analytics import lower_median_by_group


def test_lower_median_for_odd_even_and_tied_counts(spark):
    groups = {"odd": [5, 1, 3], "even": [1, 2, 3, 4], "tied": [2, 2, 7, 7], "one": [9]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v long")
    found = {r["g"]: r["median"] for r in lower_median_by_group(df, "g", "v").collect()}
    assert found == {"odd": 3, "even": 2, "tied": 2, "one": 9}
