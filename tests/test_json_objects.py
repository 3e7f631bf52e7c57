from pyspark.sql import functions as F

from reviewflow.functions.jsonfields import is_object, parse


def test_only_a_single_whole_object_counts(spark):
    cases = {'{"a": 1}': True, '\t{"a": 1} ': True, '{"a": 1} trailing': False, '{"a": 1}{"a": 2}': False,
             '{"a": 1},{"a": 2}': False, '{"a": 1}]': False, '{"a": 1}] trailing': False, '{"a": 1}, 5': False,
             "[1]": False, "42": False, "null": False, "": False, '{"a": ': False}
    df = spark.createDataFrame([(text,) for text in cases], "line string")
    found = {r["line"]: r["ok"] for r in df.select("line", is_object(F.col("line"), parse(F.col("line"))).alias("ok")).collect()}
    assert found == cases
