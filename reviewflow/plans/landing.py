"""Jobs over raw landing files and the warehouse table.

``avg_rating_job`` is the batch job of this project: every raw review file of
an input folder in, per-category average ratings out as tab-separated part
files. The other functions are its parts and the loaders around it.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.functions import jsonfields as J
from reviewflow.operators import reviews as R
from reviewflow.operators import topics as T
from reviewflow.operators.ratings import avg_rating_per_category, valid_category_ratings
from reviewflow.session import fresh_dir, use_utc
from reviewflow.sources import files, topics as topic_io, warehouse
from reviewflow.sources.category_files import read_category_files
from reviewflow.sources.tables import read_table, spread


def _lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, base, "review_lines"))


def review_parse(spark: SparkSession, base: str) -> DataFrame:
    return R.parse_review_lines(_lines(spark, base))


def review_validate(spark: SparkSession, base: str, rejects_path: str | None = None) -> DataFrame:
    """Every non-blank line with its first failing reason; rejects are quarantined to a Parquet folder.

    Lines are parsed once: the outcome is written partitioned by ``quarantined``,
    so the rejects table is the ``quarantined=true`` partition and the result is
    read back from the same files.
    """
    out = R.validate_reviews(R.parse_review_lines(_lines(spark, base)))
    out = out.select("file_name", "line_no", "reason", "category", "rating",
                     F.col("reason").isNotNull().alias("quarantined"))
    target = rejects_path or fresh_dir(spark, "review-outcomes")
    out.write.mode("errorifexists").partitionBy("quarantined").parquet(target)
    return spark.read.schema(out.schema).parquet(target).drop("quarantined")


def review_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.reject_summary(_lines(spark, base))


def averages_from_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average rating per category over every valid line of every file under ``input_dir``."""
    use_utc(spark)
    lines = files.review_scan(spark, input_dir, "text")
    return avg_rating_per_category(valid_category_ratings(R.parse_review_lines(lines)))


def avg_rating_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read all raw review files, validate each line, write ``category<TAB>avg_rating`` part files.

    Refuses an output folder that already exists. Returns the aggregate that was written.
    """
    result = averages_from_files(spark, input_dir)
    files.result_write(result, output_dir, mode="error")
    return result


def category_files_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Average rating per category over review files of several formats, with the category in the file name.

    Records whose rating is missing, not finite or out of range are counted as rejected.
    Writes the averages to ``output_dir``, which must not exist, and returns them.
    """
    use_utc(spark)
    counted = F.when(R.rating_in_range(F.col("rating")), F.col("rating"))
    found = read_category_files(spark, input_dir).groupBy("category").agg(
        F.count(counted).alias("n_reviews"), (F.count("*") - F.count(counted)).alias("n_rejected"), F.sum(counted).alias("rating_sum"))
    found = found.withColumn("avg_rating", F.col("rating_sum") / F.when(F.col("n_reviews") > 0, F.col("n_reviews")))
    found.write.mode("error").parquet(output_dir)
    return spark.read.schema(found.schema).parquet(output_dir)


def roundtrip_from_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run the job, then read all its part files back with the fixed result schema."""
    avg_rating_job(spark, input_dir, output_dir)
    return files.result_read(spark, output_dir)


def files_to_topic_messages(lines: DataFrame) -> DataFrame:
    """Valid raw review lines encoded as keyed JSON messages (file_name, line_no, key, value).

    review_id, reviewer_id, product_id, review_text and review_time are passed
    on exactly as they appear in the line; category is trimmed and rating is a number.
    """
    cleaned = lines.withColumn("_line", R.clean_line(F.col("line"))).filter(F.length("_line") > 0)
    v = J.parse(F.col("_line"))
    d = cleaned.withColumn("_v", v).withColumn("is_object", J.is_object(F.col("_line"), F.col("_v")))
    vv = F.col("_v")
    d = d.select("file_name", "line_no", "is_object", J.get_str(vv, "category").alias("category"),
                 J.get_number_or_numeric_text(vv, "rating").alias("rating"), J.get_str(vv, "product_id").alias("_pid"),
                 *[F.try_variant_get(vv, f"$.{f}", "variant").alias(f)
                   for f in ("review_id", "reviewer_id", "product_id", "review_text", "review_time")])
    valid = d.filter(R.reject_reason(F.col("is_object"), F.col("category"), F.col("rating")).isNull())
    valid = valid.withColumn("category", R.trim_ws(F.col("category")))
    payload = F.to_json(F.struct("review_id", "reviewer_id", "product_id", "category", "rating", "review_text",
                                 "review_time"), {"ignoreNullFields": "false"})
    return valid.select("file_name", "line_no", F.encode(F.col("_pid"), "UTF-8").alias("key"),
                        F.encode(payload, "UTF-8").alias("value"))


def publish_review_files(spark: SparkSession, lines: DataFrame, topic_path: str, rejects_path: str,
                         max_bytes: int = T.MAX_MESSAGE_BYTES, servers: str | None = None) -> DataFrame:
    """Validate, encode, route oversized messages to rejects, publish the rest; returns what was sent.

    Lines are parsed and encoded once into an outbox partitioned by ``accepted``;
    rejects and the published messages are both read from it.
    """
    outbox = rejects_path.rstrip("/") + "-outbox"
    T.size_guard(files_to_topic_messages(lines), max_bytes).write.mode("errorifexists").partitionBy("accepted").parquet(outbox)
    boxed = spark.read.schema("file_name string, line_no bigint, key binary, value binary, size_bytes bigint, "
                              "accepted boolean").parquet(outbox)
    boxed.filter(~F.col("accepted")).drop("accepted").write.mode("append").parquet(rejects_path)
    sent = boxed.filter("accepted").drop("accepted", "size_bytes")
    if servers:
        topic_io.write_kafka(sent, servers, "reviews")
    else:
        topic_io.write_dump(sent, topic_path, "reviews")
    return sent


def review_files_to_topic(spark: SparkSession, base: str) -> DataFrame:
    topic = fresh_dir(spark, "reviews-topic")
    rejects = fresh_dir(spark, "reviews-topic-rejects")
    return publish_review_files(spark, _lines(spark, base), topic, rejects)


def warehouse_review_load(spark: SparkSession, base: str, table: str = "reviews_by_month") -> DataFrame:
    """Load the current version of every review into a catalog table partitioned by review month.

    The first load creates the table from the whole input; the load is then
    repeated for the latest month only, which replaces that partition and
    leaves the others untouched. The table is read back by name.
    """
    use_utc(spark)
    recs = read_table(spark, base, "review_records")
    cur = R.latest_versions(recs).withColumn("review_month", F.date_format("review_time", "yyyy-MM"))
    path = fresh_dir(spark, "warehouse-" + table)
    warehouse.create_partitioned_table(cur, table, ["review_month"], path)
    latest = warehouse.read_table_by_name(spark, table).agg(F.max("review_month")).first()[0]
    if latest is not None:
        warehouse.overwrite_partitions(spark, cur.filter(F.col("review_month") == latest), table)
    return warehouse.read_table_by_name(spark, table).select(*recs.columns, "review_month")


def main(argv: list[str] | None = None) -> int:
    """``python -m reviewflow.plans.landing <input dir> <output dir>``"""
    from reviewflow.session import build_session
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 2:
        print("usage: python -m reviewflow.plans.landing <input dir> <output dir>", file=sys.stderr)
        return 2
    spark = build_session()
    avg_rating_job(spark, args[0], args[1])
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
