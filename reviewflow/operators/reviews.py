"""Review records: current versions, validity, raw-line parsing and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions import jsonfields as J
from reviewflow.functions.text import clean_line, fold_key, trim_ws

REJECT_REASONS = ("malformed", "missing_category", "bad_rating", "out_of_range")
PARSED_FIELDS = ("review_id", "reviewer_id", "product_id", "category", "rating", "summary",
                 "review_text", "helpful_votes", "total_votes", "review_time", "verified")


def rating_in_range(rating: Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Finite rating within [lo, hi]. NaN must be excluded explicitly: Spark orders NaN above all numbers."""
    return rating.isNotNull() & ~F.isnan(rating) & (rating >= lo) & (rating <= hi)


def latest_versions(records: DataFrame, key: str = "review_id", version: str = "ingested_at",
                    with_counts: bool = False) -> DataFrame:
    """One row per key: the row with the greatest version.

    Rows equal in key and version are copies, so the winner is unique in value.
    A single hash aggregation with a partial (map-side) step; no window, so a
    key with many versions never lands in one sort buffer.
    """
    others = [c for c in records.columns if c != key]
    aggs = [F.max_by(F.struct(*others), F.col(version)).alias("_row")]
    if with_counts:
        aggs += [F.count_distinct(version).alias("n_versions"), F.count(F.lit(1)).alias("n_rows")]
    out = records.groupBy(key).agg(*aggs)
    cols = [key, "_row.*"] + (["n_versions", "n_rows"] if with_counts else [])
    return out.select(*cols)


def current_valid_reviews(records: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Current version of every review, kept when valid; category trimmed.

    Valid: rating finite and within [lo, hi], category non-empty after trimming.
    """
    cur = latest_versions(records.select("review_id", "product_id", "reviewer_id", "category",
                                         "rating", "verified", "review_time", "ingested_at"))
    cur = cur.withColumn("category", trim_ws(F.col("category")))
    return cur.filter(rating_in_range(F.col("rating"), lo, hi) & (F.length("category") > 0))


def current_reviews(records: DataFrame) -> DataFrame:
    """Current version of every review with its number of versions and loaded rows."""
    cur = latest_versions(records, with_counts=True)
    return cur.select("review_id", "product_id", "reviewer_id", "category", "rating",
                      "review_text", "review_time", "ingested_at",
                      F.col("n_versions").cast("bigint"), F.col("n_rows").cast("bigint"))


def parse_review_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Decode raw JSON review lines into typed fields.

    The line is cleaned (one BOM, trailing white space); lines then empty are
    dropped. Fields of the wrong JSON type are null. ``rating`` also accepts a
    quoted decimal number.
    """
    cleaned = lines.withColumn("_line", clean_line(F.col(line_col))).filter(F.length("_line") > 0)
    v = J.parse(F.col("_line"))
    keep = [c for c in lines.columns if c != line_col]
    with_v = cleaned.withColumn("_v", v).withColumn("is_object", J.is_object(F.col("_line"), F.col("_v")))
    vv = F.col("_v")
    sel = [F.col(c) for c in keep] + [F.col("is_object")]
    for name in PARSED_FIELDS:
        sel.append(F.when(F.col("is_object"), _rebind(name, vv)).alias(name))
    return with_v.select(*sel)


def _rebind(name: str, v: Column) -> Column:
    """Field expression over the parsed variant column."""
    if name == "review_id":
        return J.get_int(v, "review_id")
    if name in ("reviewer_id", "product_id", "category", "summary", "review_text"):
        return J.get_str(v, name)
    if name == "rating":
        return J.get_number_or_numeric_text(v, "rating")
    if name == "helpful_votes":
        return J.get_int_element(v, "helpful", 0)
    if name == "total_votes":
        return J.get_int_element(v, "helpful", 1)
    if name == "review_time":
        return F.timestamp_seconds(J.get_int(v, "review_time"))
    if name == "verified":
        return J.get_bool(v, "verified")
    raise KeyError(name)


def reject_reason(is_object: Column, category: Column, rating: Column,
                  lo: float = 1.0, hi: float = 5.0) -> Column:
    """First failing rule, or null for a valid review."""
    return (F.when(~is_object, F.lit("malformed"))
            .when(category.isNull() | (F.length(trim_ws(category)) == 0), F.lit("missing_category"))
            .when(rating.isNull(), F.lit("bad_rating"))
            .when(~rating_in_range(rating, lo, hi), F.lit("out_of_range")))


def validate_reviews(parsed: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Add ``reason`` (null when valid); category trimmed and rating kept only for valid rows."""
    reason = reject_reason(F.col("is_object"), F.col("category"), F.col("rating"), lo, hi)
    out = parsed.withColumn("reason", reason)
    return (out.withColumn("category", F.when(F.col("reason").isNull(), trim_ws(F.col("category"))))
               .withColumn("rating", F.when(F.col("reason").isNull(), F.col("rating"))))


def split_valid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejects with their reason)."""
    return (validated.filter(F.col("reason").isNull()).drop("reason"),
            validated.filter(F.col("reason").isNotNull()))


def reject_summary(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines, files and share of all lines per outcome: each reject reason, 'valid' and 'blank'."""
    cleaned = lines.withColumn("_blank", F.length(clean_line(F.col(line_col))) == 0)
    parsed = validate_reviews(parse_review_lines(cleaned.filter(~F.col("_blank")), line_col))
    outcomes = (parsed.select("file_name", F.coalesce("reason", F.lit("valid")).alias("reason"))
                .unionByName(cleaned.filter("_blank").select("file_name", F.lit("blank").alias("reason"))))
    per = outcomes.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"),
                                         F.count_distinct("file_name").alias("n_files"))
    # Every line has exactly one outcome, so the outcome counts add up to the table's rows.
    # The window runs over at most six aggregated rows.
    total = F.sum("n_lines").over(Window.partitionBy())
    return per.select("reason", "n_lines", "n_files", (F.col("n_lines") / total).alias("share"))


def category_spellings(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each distinct raw category value with its canonical root name.

    Counting happens first, so the Python folding step sees one row per distinct
    spelling, never per review. Root names are matched by an equi-join on the
    folded key.
    """
    raw = records.groupBy(F.col("category").alias("raw_category")).agg(F.count(F.lit(1)).alias("n_rows"))
    raw = raw.withColumn("_k", fold_key(F.col("raw_category")))
    roots = (taxonomy.filter(F.col("level") == 1)
             .select(F.col("name").alias("canonical"), fold_key(F.col("name")).alias("_k")))
    return (raw.join(roots, "_k", "left")
               .select("raw_category", "canonical", F.col("n_rows").cast("bigint")))
