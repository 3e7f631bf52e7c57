"""Bulk loads, comparison and past values of the keyed review store on hand-made rows."""

import datetime as dt
import glob
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewflow.operators import cell_store

RECORDS = ("review_id long, product_id string, reviewer_id string, rating double, helpful array<long>, verified boolean, "
           "summary string, review_text string, review_time timestamp, ingested_at timestamp")
CHANGES = "row_key string, family string, qualifier string, cell_ts timestamp, seq long, op string, value string"


def t(day):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def test_number_text(spark):
    cases = {4.0: "4", 4.5: "4.5", 0.0: "0", -1.0: "-1", 10.0: "10", 100.25: "100.25", 0.0001: "0.0001", 0.25: "0.25",
             float("nan"): None, float("inf"): None}
    found = spark.createDataFrame([(x,) for x in cases], "x double").select("x", cell_store.number_text(F.col("x")).alias("s")).collect()
    assert [r["s"] for r in found] == list(cases.values())


def test_cells_of_reviews(spark, tmp_path):
    rows = [(1, "P", "A", 4.0, [3, 7], True, "", "old", t(1), t(1)), (1, "P", "A", 4.5, [3, None], None, "", None, t(1), t(2)),
            (2, "P", "B", float("nan"), None, False, None, "a\n\tb", t(1), t(1)),
            (3, "P", "B", 2.0, [0, 0], False, "s", "later review of the same key", t(3), t(1))]
    cells = cell_store.review_cells(cell_store.reviews_by_key(spark.createDataFrame(rows, RECORDS)))
    want = {("P#A", "r", "rating"): "4.5", ("P#A", "r", "summary"): "", ("P#B", "r", "rating"): "2", ("P#B", "r", "summary"): "s",
            ("P#B", "r", "text"): "later review of the same key", ("P#B", "m", "helpful"): "0/0", ("P#B", "m", "verified"): "false"}
    for _ in range(2):
        cell_store.bulk_load(cells, str(tmp_path / "store"))
        assert {tuple(r)[:3]: r["value"] for r in cell_store.loaded_cells(spark, str(tmp_path / "store")).collect()} == want


def test_files_have_sorted_key_ranges_of_bounded_size(spark, tmp_path):
    pick = random.Random(5)
    rows = [("HOT#" if pick.random() < 0.5 else f"P{pick.randrange(50):02d}#", i, pick.randrange(400)) for i in range(3000)]
    cells = spark.createDataFrame([(f"{p}{i:05d}", "r", "text", "x" * n, t(0)) for p, i, n in rows], cell_store.CELL_SCHEMA)
    folder = cell_store.bulk_load(cells, str(tmp_path), most_bytes=40_000)
    ranges = []
    for name in glob.glob(os.path.join(folder, "range=*", "*.parquet")):
        table = pq.ParquetFile(name).read().to_pylist()
        keys = [r["row_key"] for r in table]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1], sum(len(r["row_key"]) + len(r["value"]) + cell_store.CELL_OVERHEAD for r in table)))
    ranges.sort()
    assert len(ranges) == len(glob.glob(os.path.join(folder, "range=*"))) > 20
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    sizes = [size for _, _, size in ranges]
    assert max(sizes) <= 40_000 and min(sizes[:-1]) > 10_000
    assert cell_store.loaded_cells(spark, str(tmp_path)).count() == 3000


def test_ratings_compared_as_numbers(spark):
    reviews = spark.createDataFrame([("a", 4.0), ("b", 4.0), ("c", None), ("d", float("nan")), ("e", 1.0)], "row_key string, rating double")
    live = spark.createDataFrame([(k, "r", "rating", v, t(0)) for k, v in
                                  [("a", "4.0"), ("b", "5"), ("c", "n/a"), ("d", "1e999"), ("f", "3"), ("F", "3")]]
                                 + [("e", "r", "text", "1", t(0))], cell_store.CELL_SCHEMA)
    found = {r["row_key"]: tuple(r)[1:] for r in cell_store.compared_ratings(reviews, live).collect()}
    assert found == {"a": (4.0, 4.0, "equal"), "b": (4.0, 5.0, "different"), "c": (None, None, "equal"), "d": (None, None, "equal"),
                     "e": (1.0, None, "missing_in_store"), "f": (None, 3.0, "missing_in_warehouse"), "F": (None, 3.0, "missing_in_warehouse")}


@pytest.mark.parametrize("block", ["day", "year"])
def test_rating_at_vote_equals_the_snapshot_of_that_moment(spark, block):
    pick = random.Random(11)
    rows = []
    for seq in range(700):
        op, family, qualifier = pick.choice([("Put", "r", "rating")] * 3 + [("Put", "m", "helpful")] * 3 + [
            ("DeleteColumn", "r", "rating"), ("DeleteFamily", "r", None), ("DeleteFamily", "m", None), ("Put", "r", "text")])
        rows.append((pick.choice(["hot", "hot", "k1", "k2", "k3"]), family, qualifier, t(pick.randrange(40) / 4), seq, op,
                     str(seq) if op == "Put" else None))
    want = {}
    for key, family, qualifier, voted, seq, op, votes in rows:
        if (op, family, qualifier) == ("Put", "m", "helpful"):
            seen = [r for r in rows if r[0] == key and r[3] <= voted and r[1] == "r"]
            top = max(((r[3], r[4], r[6]) for r in seen if r[5] == "Put" and r[2] == "rating"), default=None)
            gone = max((r[3] for r in seen if r[5] == "DeleteFamily" or (r[5] == "DeleteColumn" and r[2] == "rating")), default=None)
            want[seq] = (votes, top[2]) if top and (gone is None or top[0] > gone) else (votes, None)
    found = cell_store.ratings_at_votes(spark.createDataFrame(rows, CHANGES), block).collect()
    assert {r["seq"]: (r["votes"], r["rating"]) for r in found} == want
