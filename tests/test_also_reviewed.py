"""Products reviewed by the same people, against a comparison of all pairs."""

import random
from itertools import combinations

from reviewflow.operators.also_reviewed import _of_few, _with_many, also_reviewed


def all_pairs(rows):
    people = {}
    for product, reviewer in rows:
        if product is not None and reviewer is not None:
            people.setdefault(product, set()).add(reviewer)
    partners = {}
    for a, b in combinations(people, 2):
        common = len(people[a] & people[b])
        share = common / len(people[a] | people[b])
        if common >= 2 and share >= 0.1:
            partners.setdefault(a, []).append((-share, b, common))
            partners.setdefault(b, []).append((-share, a, common))
    return {(a, i + 1): (b, common, -share) for a, found in partners.items() for i, (share, b, common) in enumerate(sorted(found)[:5])}


def found(spark, rows):
    reviews = spark.createDataFrame(rows, "product_id string, reviewer_id string")
    return {(r["product_id"], r["rank"]): tuple(r)[2:] for r in also_reviewed(reviews).collect()}


def test_equals_all_pairs_with_busy_reviewers(spark):
    pick = random.Random(5)
    # Reviewers 0 and 1 review nearly everything, the others choose popular products more often.
    rows = [(f"p{n}", f"u{u}") for n in range(90) for u in (0, 1) if pick.random() < 0.9]
    rows += [(f"p{int(90 * pick.random() ** 2)}", f"u{pick.randrange(2, 160)}") for _ in range(1100)]
    rows += rows[:50] + [(None, "u0"), ("p1", None)]
    wanted = all_pairs(rows)
    assert found(spark, rows) == wanted and len(wanted) > 200


def test_pairs_at_the_limits(spark):
    # a and b share exactly a tenth of 20 reviewers; c and d one fewer of the same number; e and f only one.
    rows = [("a", f"x{i}") for i in range(11)] + [("b", f"x{i}") for i in range(9, 20)]
    rows += [("c", f"y{i}") for i in range(11)] + [("d", f"y{i}") for i in range(9, 21)]
    rows += [("e", "z"), ("f", "z")]
    assert found(spark, rows) == {("a", 1): ("b", 2, 0.1), ("b", 1): ("a", 2, 0.1)}
    assert found(spark, []) == {}


def test_products_of_few_and_of_many_reviewers_without_long_joins(spark):
    pick = random.Random(8)
    # Twenty busy reviewers share most small products; some products have far more reviewers than others.
    rows = [(f"s{n}", f"u{int(20 * pick.random() ** 2)}") for n in range(150) for _ in range(5)]
    rows += [(f"m{n}", f"u{pick.randrange(20 + 9 * n)}") for n in range(25) for _ in range(20 + 6 * n)]
    wanted = all_pairs(rows)
    assert found(spark, rows) == wanted and len(wanted) > 400


def test_small_products_meet_only_by_two_reviewers(spark):
    # One reviewer of all 300 products, and one more of the first two.
    rows = [(n, 2, 0, 300) for n in range(300)] + [(0, 2, 1, 2), (1, 2, 1, 2)]
    busy = spark.createDataFrame(rows, "product int, n long, reviewer long, products long")
    assert [tuple(r) for r in _of_few(busy, 0.1).collect()] == [(0, 1, 2, 2, 2)]
    assert _with_many(busy, 40, 0.1, 2).count() == 0
