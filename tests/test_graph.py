"""Dense cores and reviewer groups against plain loops."""

import random
from collections import Counter

import pytest

from reviewflow.operators.graph import connected_components, copied_text_groups, dense_core
from reviewflow.plans import reports


def brute_core(rows, least):
    while True:
        people, things = Counter(r[1] for r in rows), Counter(r[2] for r in rows)
        kept = [r for r in rows if people[r[1]] >= least and things[r[2]] >= least]
        if len(kept) == len(rows):
            return {r[0]: (people[r[1]], things[r[2]]) for r in rows}
        rows = kept


def chain(length):
    """Pairs that lose exactly one reviewer or product a round, from one end to the other."""
    return [pair for i in range(length) for pair in ((f"u{i}", f"i{i}"), (f"u{i}", f"i{i + 1}"))]


@pytest.mark.parametrize("pairs, least", [
    (chain(8) + [("u9", "u9")], 2),
    (chain(6) + [("u0", "i6")], 2),
    ([(f"u{random.Random(i).randrange(60)}", f"i{int(random.Random(-i - 1).random() ** 3 * 40)}") for i in range(420)], 5),
    ([("a", "a")] * 5 + [("a", "b")] * 4, 5),
    ([], 5)])
def test_core_equals_repeated_removal(spark, pairs, least):
    rows = [(i, u, p) for i, (u, p) in enumerate(pairs)]
    frame = spark.createDataFrame(rows + [(-1, None, "i1"), (-2, "u1", None)], "review_id long, reviewer_id string, product_id string")
    found = {r["review_id"]: (r["reviewer_reviews"], r["product_reviews"]) for r in dense_core(frame, least).collect()}
    assert found == brute_core(rows, least)


def test_stored_reviews_core(spark, sf):
    current = reports._current(spark, sf, "reviewer_id", "product_id").select("review_id", "reviewer_id", "product_id").collect()
    found = {r["review_id"]: (r["reviewer_reviews"], r["product_reviews"]) for r in reports.five_core_reviews(spark, sf).collect()}
    assert found == brute_core([tuple(r) for r in current], 5)


def test_components_of_text_nodes(spark):
    edges = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)] + [("z", f"y{i}") for i in range(30)] + [("q", "q"), (None, "q")]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert found == {**{f"n{i:02d}": "n00" for i in range(21)}, "z": "y0", **{f"y{i}": "y0" for i in range(30)}}


def test_groups_of_copied_texts(spark):
    # Made-up reviews: A and B share one text, B and C another; D repeats only itself; E and F share a short text.
    rows = [("A", "one two three four five"), ("B", "One  two\tTHREE four five"), ("B", "six seven eight nine ten"),
            ("C", "six seven eight nine ten "), ("D", "alone one two three four"), ("D", "alone one two three four"),
            ("E", "too short"), ("F", "too short"), ("G", None), (None, "one two three four five")]
    rows += [(f"X{i:04d}", "the very same text of thousands") for i in range(3000)]
    found = {r["reviewer_id"]: tuple(r)[1:] for r in copied_text_groups(spark.createDataFrame(rows, "reviewer_id string, review_text string")).collect()}
    assert found == {**dict.fromkeys("ABC", ("A", 3, 2)), **{f"X{i:04d}": ("X0000", 3000, 1) for i in range(3000)}}
