"""Adjusted ratings against a direct solution of the same equations."""

import random

import numpy as np
import pytest

from reviewflow.operators.fair_ratings import adjusted_ratings

SCHEMA = "reviewer_id string, product_id string, rating double"


def solved(rows):
    people, things = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    mean = np.mean([r[2] for r in rows])
    lines = np.zeros((len(rows), len(people) + len(things)))
    for i, (u, p, _) in enumerate(rows):
        lines[i, people.index(u)] = lines[i, len(people) + things.index(p)] = 1
    right = lines.T @ (np.array([r[2] for r in rows]) - mean)
    merits = np.linalg.solve(lines.T @ lines + 5 * np.eye(lines.shape[1]), right)[len(people):]
    return dict(zip(things, merits + mean))


@pytest.mark.parametrize("people, things, n", [(40, 15, 300), (3, 4, 900), (200, 1, 200), (1, 1, 1)])
def test_equals_a_direct_solution(spark, people, things, n):
    pick = random.Random(people)
    # Many reviews for few people make leanings and merits hard to tell apart; some pairs repeat.
    rows = [(f"u{pick.randrange(people)}", f"p{int(things * pick.random() ** 2)}", float(pick.randint(1, 5))) for _ in range(n)]
    found = adjusted_ratings(spark.createDataFrame(rows, SCHEMA)).collect()
    wanted = solved(rows)
    assert {r["product_id"] for r in found} == set(wanted)
    for r in found:
        own = [x[2] for x in rows if x[1] == r["product_id"]]
        assert abs(r["adjusted_rating"] - wanted[r["product_id"]]) < 1e-5
        assert r["n_reviews"] == len(own) and abs(r["avg_rating"] - np.mean(own)) < 1e-12


def test_equal_ratings_stay_and_no_reviews_give_no_rows(spark):
    rows = [(f"u{i % 7}", f"p{i % 5}", 4.0) for i in range(60)]
    assert {r["adjusted_rating"] for r in adjusted_ratings(spark.createDataFrame(rows, SCHEMA)).collect()} == {4.0}
    assert adjusted_ratings(spark.createDataFrame([], SCHEMA)).collect() == []
