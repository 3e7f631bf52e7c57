"""Catalog partition overwrite and result part files."""

import os

import pytest
from pyspark.errors import AnalysisException

from reviewflow.sources import files, warehouse


def test_overwrite_replaces_only_present_partitions(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", "2024-01"), (2, "b", "2024-02")], "id long, v string, review_month string")
    warehouse.create_partitioned_table(df, "t_months", ["review_month"], str(tmp_path / "t"))
    warehouse.overwrite_partitions(spark, spark.createDataFrame([(3, "c", "2024-02")], df.schema), "t_months")
    got = sorted(map(tuple, warehouse.read_table_by_name(spark, "t_months").select("id", "v", "review_month").collect()))
    assert got == [(1, "a", "2024-01"), (3, "c", "2024-02")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    # Loading the same batch twice gives the same table.
    warehouse.overwrite_partitions(spark, spark.createDataFrame([(3, "c", "2024-02")], df.schema), "t_months")
    assert sorted(map(tuple, spark.table("t_months").select("id", "v", "review_month").collect())) == got


def test_result_files_round_trip_and_refuse_existing(spark, tmp_path):
    # Made-up categories with a tab, a quote and surrounding non-ASCII text.
    rows = [("Audio Gear", 4.25), ("Kitchen\tware", 3.0), ('Say "hi"', 1.5), ("Home Décor", 2.0 / 3.0)]
    df = spark.createDataFrame(rows, "category string, avg_rating double")
    out = str(tmp_path / "out")
    files.result_write(df, out)
    assert any(n.startswith("part-") for n in os.listdir(out))
    assert sorted(map(tuple, files.result_read(spark, out).collect())) == sorted(rows)
    before = sorted(os.listdir(out))
    with pytest.raises(AnalysisException):
        files.result_write(df, out)
    assert sorted(os.listdir(out)) == before
