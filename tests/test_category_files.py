"""Review files of three formats whose names tell the category."""

import csv
import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reviewflow.plans.landing import category_files_job
from reviewflow.sources.category_files import category_file_name, read_category_files

NAMES = ["Toys & Games", "Home Décor", "Home Décor", " A+B/100%.x ", "toys & games"]
# Made-up texts that would break careless readers.
TEXTS = ['say "hi", twice', "a\tb\nc\r\nd", ",,,\n\"\"", "", None, "plain", "x" * 300_000]


def test_formats_agree_and_names_come_back(spark, tmp_path):
    names = {r["c"]: r["n"] for r in spark.createDataFrame([(n,) for n in NAMES], "c string").select("c", category_file_name(F.col("c")).alias("n")).collect()}
    folder = tmp_path / "in"
    folder.mkdir()
    ratings = [5.0, 1.0, 4.0, None, float("nan"), 7.0, 2.5]
    rows = [{"review_id": i, "reviewer_id": f"r{i}", "product_id": "p", "rating": rating, "review_text": text, "review_time": "2024-01-01T00:00:00Z"}
            for i, (rating, text) in enumerate(zip(ratings, TEXTS))]
    for category in NAMES:
        with open(folder / f"{names[category]}.1.jsonl", "w") as out:
            out.writelines(json.dumps({k: v for k, v in row.items() if v is not None}) + "\n" for row in rows)
        with open(folder / f"{names[category]}.2.csv", "w", newline="") as out:
            writer = csv.DictWriter(out, list(rows[0]), lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows)
    at = [row | {"review_time": dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)} for row in rows]
    pq.write_table(pa.Table.from_pylist(at), folder / f"{names[NAMES[0]]}.3.parquet")
    records = read_category_files(spark, str(folder))
    assert records.count() == len(rows) * 11
    assert records.where("review_time = '2024-01-01T00:00:00Z'").count() == len(rows) * 11
    found = {r["category"]: tuple(r)[1:] for r in category_files_job(spark, str(folder), str(tmp_path / "out")).collect()}
    assert found == {name: (4 * n, 3 * n, 12.5 * n, 12.5 / 4) for name, n in zip(NAMES, [3, 2, 2, 2, 2])}
    with pytest.raises(AnalysisException):
        category_files_job(spark, str(folder), str(tmp_path / "out"))
