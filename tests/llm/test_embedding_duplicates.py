import numpy as np
import pytest

from reviewflow.llm import embedding_duplicates
from reviewflow.llm.embedding_duplicates import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(vectors):
    """(links of each id, component of each id) over all pairs."""
    ids = sorted(vectors)
    unit = np.array([vectors[i] for i in ids], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    label = np.arange(len(ids))
    while True:
        new = np.minimum(label, np.where(near, label, len(ids)).min(1))
        if (new == label).all():
            return dict(zip(ids, near.sum(1).tolist())), {i: ids[k] for i, k in zip(ids, label)}
        label = new


def crowd(n_groups, members, spread, width=16):
    """Groups of like vectors around random centres, the first one ten times as large."""
    random = np.random.default_rng(7)
    rows = [centre + spread * random.normal(size=width)
            for g, centre in enumerate(random.normal(size=(n_groups, width))) for _ in range(members * (10 if g == 0 else 1))]
    order = random.permutation(len(rows))
    return {int(i): np.float32(rows[k]).tolist() for i, k in enumerate(order)}


@pytest.mark.parametrize("part_rows", [4096, 40])
def test_links_match_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(embedding_duplicates, "CELL_ROWS", 30)
    monkeypatch.setattr(embedding_duplicates, "PART_ROWS", part_rows)
    vectors = crowd(60, 12, 0.25)
    vectors |= {5_000 + i: vectors[3] for i in range(50)}
    found = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame([(i, v, None) for i, v in vectors.items()], SCHEMA)).collect()}
    links, groups = brute(vectors)
    assert set(found) == set(links)
    assert all(found[i]["n_links"] <= links[i] for i in links)
    assert sum(r["n_links"] for r in found.values()) >= 0.95 * sum(links.values())
    assert np.mean([found[i]["component_id"] == groups[i] for i in groups]) > 0.95
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


def test_recall_on_stored_vectors(spark, sf):
    rows = spark.read.parquet(f"{sf}/embeddings.parquet").collect()
    random = np.random.default_rng(3)
    vectors = {r["vec_id"]: r["embedding"] for r in rows}
    for i in range(1500):
        base = np.array(rows[i % len(rows)]["embedding"])
        vectors[10_000 + i] = np.float32(base + random.uniform(0, 0.06) * random.normal(size=len(base))).tolist()
    found = linked_vectors(spark.createDataFrame([(i, v, 1) for i, v in vectors.items()], SCHEMA)).collect()
    assert sum(r["n_links"] for r in found) >= 0.9 * sum(brute(vectors)[0].values())


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [2.0, 0.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, None), (5, [0.0, 0.0, 0.0]), (6, [1.0, None, 0.0]),
            (7, [float("nan"), 1.0, 0.0]), (8, [float("inf"), 1.0, 0.0]), (9, [1.0]), (10, []), (None, [1.0, 0.0, 0.0]), (11, [0.0, 1.0, 0.0])]
    frame = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    found = {r["vec_id"]: tuple(r)[1:] for r in linked_vectors(frame).collect()}
    linked = {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)}
    assert found == {**{i: (0, i, True) for i in range(4, 12)}, **linked, None: (0, None, False)}
    assert linked_vectors(frame.limit(0)).count() == 0
    assert linked_vectors(frame.where("vec_id IN (4, 5)")).count() == 2
