from reviewflow.operators.analytics import taxonomy_ancestors


def test_ancestors_at_any_depth(spark):
    # Made-up tree: a chain of 12 nodes with wrong level numbers, a lone root, and two nodes that name each other as parent.
    rows = [(i, i - 1 if i else None, f"n{i}", 1) for i in range(12)] + [(50, None, "root", 1), (60, 61, "a", 2), (61, 60, "b", 2)]
    found = taxonomy_ancestors(spark.createDataFrame(rows, "category_id int, parent_id int, name string, level int"))
    want = {(i, k) for i in range(12) for k in range(i + 1)} | {(50, 50)} | {(a, b) for a in (60, 61) for b in (60, 61)}
    assert sorted(map(tuple, found.collect())) == sorted(want)
