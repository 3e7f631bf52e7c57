"""Quality rules: countable faults of a text, and how much its n-grams look like trusted text.

Everything runs as DataFrame expressions and Spark ML transformers inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.tables import broadcast_if_small, read, words

SYMBOLS = "[#*$%&|<>]"
BUCKETS = 1 << 14
MIN_WORDS = 50
# Texts scoring this many standard deviations under the trusted mean are rejected.
DEVIATIONS = 4.0


def faults(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    A null or empty text has no words and fails. Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.withColumn("_words", words(F.col("text"))).withColumns({
        "_h": F.transform("_words", lambda w: F.xxhash64(w)),
        "_lines": F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    # Equal three-word windows become neighbours by sorting; most texts have none and skip that.
    windowed = counted.withColumn("_w", F.expr("""
        transform(slice(_h, 1, greatest(size(_h) - 2, 0)),
                  (h, i) -> xxhash64(h, get(_h, i + 1), get(_h, i + 2)))"""))
    placed = windowed.withColumn("_p", F.expr("""
        CASE WHEN size(array_distinct(_w)) < size(_w)
             THEN sort_array(transform(_w, (h, i) -> struct(h, i))) END"""))
    starts = placed.withColumn("_s", F.expr("""
        sort_array(transform(filter(_p, (x, k) -> x.h = get(_p, k - 1).h OR x.h = get(_p, k + 1).h), x -> x.i))"""))
    return starts.withColumns({
        "n_words": F.size("_h").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # Each start covers three words, or as many as lie before the next start.
        "n_repeat_words": F.coalesce(F.expr("""
            aggregate(_s, struct(-3 AS last, 0L AS n),
                      (a, i) -> struct(i AS last, a.n + least(3, i - a.last) AS n), a -> a.n)"""), F.lit(0).cast("long")),
    }).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    ).drop("_h", "_lines", "_w", "_p", "_s")


def hashed_grams(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``_words``) and ``_grams``: counts of its hashed one- and two-word grams."""
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(docs)
    joined = pairs.withColumn("_all", F.concat("_words", "_pairs"))
    return (HashingTF(numFeatures=BUCKETS, inputCol="_all", outputCol="_grams").transform(joined)
            .drop("_pairs", "_all"))


def with_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with its faults, ``llr`` and ``kept``.

    ``llr`` is the mean log-likelihood ratio of a text's hashed n-grams between two
    smoothed multinomials: one of trusted texts, one of the whole corpus. ``trusted``
    has doc_id values of texts known to be good; all of them make the target. A text is
    kept if it passes the base rules and its ratio is at most ``DEVIATIONS`` standard
    deviations under the trusted mean. Without trusted texts the base rules decide.
    Null and empty texts are not kept.
    """
    ids = broadcast_if_small(trusted.select("doc_id").where("doc_id IS NOT NULL").distinct())
    source = docs.select("doc_id", words(F.col("text")).alias("_words"))
    judged = faults(docs)
    if docs.select("doc_id").join(ids, "doc_id").isEmpty():
        return judged.drop("_words").withColumns({"llr": F.lit(0.0), "kept": ~F.col("base_failed")})
    # A trusted text counts for both multinomials; its n-grams are hashed once.
    labels = F.when(F.col("_trusted"), F.array(F.lit(0.0), F.lit(1.0))).otherwise(F.array(F.lit(0.0)))
    counted = hashed_grams(source.join(ids.withColumn("_trusted", F.lit(True)), "doc_id", "left"))
    model = NaiveBayes(featuresCol="_grams", rawPredictionCol="_raw", probabilityCol="", predictionCol="").fit(
        counted.select(F.explode(labels).alias("label"), "_grams"))
    prior = float(model.pi[1] - model.pi[0])

    def scored(df: DataFrame) -> DataFrame:
        raw = vector_to_array("_raw")
        grams = F.greatest(2 * F.size("_words") - 1, F.lit(1))
        return (model.transform(hashed_grams(df)).withColumn("llr", (raw[1] - raw[0] - prior) / grams)
                .drop("_words", "_grams", "_raw"))

    # Joined first, so that only trusted texts are split into words.
    good = docs.select("doc_id", "text").join(ids, "doc_id").select(words(F.col("text")).alias("_words"))
    ratio = F.when(F.col("_long"), F.col("llr"))
    good = scored(good.withColumn("_long", F.size("_words") >= MIN_WORDS)).agg(
        F.avg(ratio).alias("mean"), F.stddev_pop(ratio).alias("spread")).first()
    least = (good["mean"] or 0.0) - DEVIATIONS * (good["spread"] or 0.0)
    return scored(judged).withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= least))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdict on every document; labelled good documents are the trusted texts."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    trusted = read(spark, base, "labels").where("quality = 1")
    return with_quality(docs, trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "llr")
