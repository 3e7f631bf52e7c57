"""How five text filters interact: what each removes in every order they can be applied in.

A document fails a set of filters. One table of how many documents fail which set, by
language and label, answers for all orders, so texts are read only to find that set. The
filters are A: few words, B: repetitive words, C: many capitals, D: markup signs and
E: the exact text of a document with a smaller id.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.tables import joined_groups, read, stored, words

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKUP = r"[#$%&*|]"
# Copies of one text are compared with its first document in parts of about so many rows.
PART_ROWS = 1_000


def bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def failed_alone(text: Column, tokens: Column) -> Column:
    """The filters A to D that a text fails, as a sum of bits; ``tokens`` are its words."""
    n = F.size(tokens)
    fails = {"A": n < LEAST_WORDS,
             "B": F.size(F.array_distinct(tokens)) * 100 < n * LEAST_DISTINCT_PERCENT,
             "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.char_length(text) * MOST_CAPITALS_PERCENT,
             "D": text.rlike(MARKUP)}
    return sum((F.when(failed, bit(letter)).otherwise(0) for letter, failed in fails.items()), F.lit(0))


def later_copies(docs: DataFrame) -> DataFrame:
    """The doc_id of every document whose text equals that of a document with a smaller doc_id.

    Only texts whose hash occurs twice are compared, hash and text, with the first
    documents that have them.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("digest"))
    repeated = stored(texts.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated")
    texts = joined_groups(texts, repeated, "digest", "copies").withColumn("parts", F.ceil(F.col("copies") / PART_ROWS))
    firsts = (texts.groupBy("digest", "parts", "text").agg(F.min("doc_id").alias("first_id"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    copies = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    same = F.expr("c.digest = f.digest AND c.part = f.part AND c.text = f.text AND f.first_id < c.doc_id")
    return copies.alias("c").join(firsts.alias("f"), same, "left_semi").select("doc_id")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic, n): documents by language, filters failed (a sum of bits) and label."""
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words(text).alias("tokens"))
    measured = measured.select("doc_id", "part", failed_alone(F.col("text"), F.col("tokens")).alias("failed"))
    measured = stored(measured, "failed")
    empty = F.lit(None).cast("string").alias("part")
    facts = (measured.where("doc_id IS NOT NULL").select("*", F.lit(False).alias("good"), F.lit(False).alias("toxic"))
             .unionByName(later_copies(docs).select("doc_id", empty, F.lit(bit("E")).alias("failed"),
                                                    F.lit(False).alias("good"), F.lit(False).alias("toxic")))
             .unionByName(labels.where("doc_id IS NOT NULL").select(
                 "doc_id", empty, F.lit(0).alias("failed"), F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
                 F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))))
    each = facts.groupBy("doc_id").agg(F.max("part").alias("part"), F.bit_or("failed").alias("failed"),
                                       F.max("good").alias("good"), F.max("toxic").alias("toxic")).where("part IS NOT NULL")
    unnamed = measured.where("doc_id IS NULL").select("*", F.lit(False).alias("good"), F.lit(False).alias("toxic"))
    return each.unionByName(unnamed).groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every filter order does, for each language of ``docs`` (doc_id, text, lang).

    One row per part (the language, '' if null), filter_order and step with the number of
    documents kept after the step and removed by it; redundant ones fail its filter but
    are gone already, unique_fails fail no other. good_lost and toxic_lost are those
    removed that ``labels`` (doc_id, quality, toxic) marks so; shapley sums a filter's
    removals over all orders.

    A null text is empty. Rows that share a doc_id are one document, which fails what any
    of them fails. Rows without a doc_id count one each, without labels or copies. No
    documents give no rows.
    """
    counts = stored(failure_counts(docs, labels), "failure-counts")
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    places = [F.when(F.col("failed").bitwiseAND(bit(letter)) != 0, F.instr("filter_order", letter)) for letter in FILTERS]
    steps = (counts.withColumn("filter_order", F.explode(orders)).withColumn("removed_at", F.coalesce(F.least(*places), F.lit(9)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("own", F.expr(f"shiftleft(1, instr('{FILTERS}', letter) - 1)")))
    result = steps.groupBy("part", "filter_order", "step", "letter").agg(*(
        F.sum(F.expr(f"IF({which}, n, 0)")).alias(name) for name, which in {
            "kept": "removed_at > step",
            "removed": "removed_at = step",
            "redundant": "removed_at < step AND failed & own != 0",
            "unique_fails": "failed = own",
            "good_lost": "removed_at = step AND good",
            "toxic_lost": "removed_at = step AND toxic"}.items()))
    return result.withColumn("shapley", F.expr("sum(removed) OVER (PARTITION BY part, letter)")).drop("letter")


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """The interaction of the five filters over all documents."""
    return filter_interactions(read(spark, base, "documents"), read(spark, base, "labels"))
