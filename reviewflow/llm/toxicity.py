"""Toxicity: gradient-boosted trees over dense text features, with isotonic calibration.

The labelled sample is dealt by hash into three parts: one gives the lexicon (words and
word beginnings that toxic texts prefer), one the trees, one the calibration.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.tables import read, sampled_keys, stored

LABELLED_DOCS = 15_000
LEXICON_ENTRIES = 5_000
MIN_DOCS = 3
MIN_LOG_ODDS = 1.0
STRONG = 2.5
STEM_LENGTHS = (3, 4, 5, 6)
MEMO_WORDS = 300_000
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = {"you", "your", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes"}
WORD = re.compile(r"\w+")
# Letters broken up by digits or signs that stand for letters, as in "l0s3r" or "s*um".
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")


def stems(word: Column) -> Column:
    """A word and its beginnings, the latter marked by a star."""
    return F.array(word, *(F.concat(F.substring(word, 1, n), F.lit("*")) for n in STEM_LENGTHS))


def learned_lexicon(sample: DataFrame) -> dict[str, float]:
    """Log-odds of the stems that toxic texts of ``sample`` (text, toxic) prefer, ``LEXICON_ENTRIES`` at most."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]+)")))
    toxic, clean = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    rows = (sample.select("toxic", F.array_distinct(F.flatten(F.transform(words, stems))).alias("stems"))
            .select("toxic", F.explode("stems").alias("stem"))
            .groupBy("stem").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
            .where(f"t >= {MIN_DOCS}")
            .withColumn("odds", F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1)))
            .where(f"odds >= {MIN_LOG_ODDS}").orderBy(F.desc(F.col("odds") * F.sqrt("t")), "stem").limit(LEXICON_ENTRIES))
    return {row["stem"]: row["odds"] for row in rows.collect()}


class Weights(dict):
    """Lexicon weight of each word met: that of its heaviest stem, 0 if it has none."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) >= MEMO_WORDS:
            self.clear()
        found = [self.lexicon.get(word, 0.0), *(self.lexicon.get(word[:n] + "*", 0.0) for n in STEM_LENGTHS)]
        self[word] = max(found)
        return self[word]


def features(text: str, weights: Weights) -> list[float]:
    """Lexicon densities, second-person proximity, and rates of capitals, punctuation and obfuscation."""
    words = WORD.findall(text.lower())
    n, chars = max(1, len(words)), max(1, len(text))
    scores = [weights[word] for word in words]
    strong = [i for i, score in enumerate(scores) if score >= STRONG]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 5):i + 6]) for i in strong)
    return [sum(scores) / n, len(strong) / n, float(len(strong)), max(scores, default=0.0), near / n,
            len(re.findall("[A-Z]", text)) / chars, (text.count("!") + text.count("?")) / chars,
            len(OBFUSCATED.findall(text)) / n]


def text_features(text: Column, lexicon: dict[str, float]) -> Column:
    @F.arrow_udf("array<double>")
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = Weights(lexicon)
        for column in columns:
            yield pa.array([features(value.as_py() or "", weights) for value in column], pa.list_(pa.float64()))

    return measure(text)


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, the calibrated chance that a text is toxic) and ``predicted`` (score >= 0.5).

    ``labels`` (doc_id, toxic) may be learned from in full; at most ``LABELLED_DOCS`` of
    them are, chosen by hash. If a part of the sample lacks toxic or clean texts, every
    text gets the toxic share of the sample. Null and empty texts are scored as texts
    without words. Columns of these two names in ``docs`` are replaced.
    """
    labels = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(sampled_keys(labels, "doc_id", LABELLED_DOCS))
    known = F.broadcast(labels.join(chosen, "doc_id").limit(LABELLED_DOCS))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5))
    sample = stored(docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic", part.alias("part")), "labelled")
    shares = sample.groupBy(F.expr("least(part, 3) DIV 2 + int(part = 4)").alias("p")).agg(F.avg("toxic").alias("share")).collect()
    if len(shares) < 3 or any(row["share"] in (0.0, 1.0) for row in shares):
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return docs.withColumns({"score": F.lit(float(share)), "predicted": F.lit(int(share >= 0.5))})
    lexicon = learned_lexicon(sample.where("part < 2"))

    def vectors(df: DataFrame) -> DataFrame:
        return df.withColumn("_features", array_to_vector(text_features(F.col("text"), lexicon)))

    fitted = stored(vectors(sample.where("part >= 2")).select("_features", F.col("toxic").cast("double").alias("label"), "part"), "features")
    boosting = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_class",
                             maxIter=20, maxDepth=3, stepSize=0.3, seed=1)
    boosting = boosting.setRawPredictionCol("_raw").setProbabilityCol("_chance")
    trees = boosting.fit(fitted.where("part < 4"))

    def chances(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("_chance", vector_to_array("_chance")[1])

    step = IsotonicRegression(featuresCol="_chance", labelCol="label", predictionCol="_score").fit(chances(fitted.where("part = 4")))
    scored = step.transform(chances(vectors(docs)))
    return (scored.withColumn("score", F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
            .drop("_features", "_raw", "_chance", "_class", "_score"))


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of the id, that models never learn from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts predicted to be toxic, all columns as they were."""
    others = F.struct(*(F.col(name) for name in docs.columns if name not in ("doc_id", "text")), F.lit(0).alias("_"))
    scored = with_toxicity(docs.select("doc_id", "text", others.alias("_others")), labels)
    return scored.where("predicted = 0").select(*(
        name if name in ("doc_id", "text") else F.col("_others")[name].alias(name) for name in docs.columns))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents outside the held-out fifth."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, read(spark, base, "labels").where(~held_out()))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
