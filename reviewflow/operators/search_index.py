"""A stored word index over review texts, and ranked search in it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.functions.text import norm_text, token_times, word_tokens
from reviewflow.operators.ranking import top_k_per_group
from reviewflow.session import stored

# BM25: how soon repeats of a word stop to count, and how far long texts are marked down.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
# As many as a task sorts in about 100 MB of memory.
POSTINGS_PER_FILE = 1_000_000


def build_index(reviews: DataFrame, folder: str) -> None:
    """Index ``reviews`` (review_id, review_text) in three tables under ``folder``.

    ``postings`` has a row for every word of every review, sorted by word, so that a search
    reads only the parts of the files that hold its words; a very common word fills several
    files. ``terms`` says how many reviews have a word, ``totals`` how many reviews there are
    and their mean length in words. Reviews without a word are left out.
    """
    spark = reviews.sparkSession
    texts = reviews.select("review_id", word_tokens(norm_text(F.col("review_text"))).alias("tokens"))
    texts = stored(texts.where("size(tokens) > 0"), "tokens")
    words = texts.select("review_id", F.size("tokens").alias("length"), F.inline(token_times(F.col("tokens"))))
    # Stored first: partitioning by range reads its input twice.
    postings = stored(words.select("token", "review_id", "length", "times"), "postings")
    order = ["token", "review_id"]
    parts = postings.count() // POSTINGS_PER_FILE + 1
    postings.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(f"{folder}/postings")
    index = spark.read.schema(postings.schema).parquet(f"{folder}/postings")
    index.groupBy("token").agg(F.count("*").alias("n_reviews")).write.parquet(f"{folder}/terms")
    texts.agg(F.count("*").alias("n_reviews"), F.avg(F.size("tokens")).alias("mean_length")).write.parquet(f"{folder}/totals")


def search(spark: SparkSession, folder: str, searches: Sequence[str], most: int = 10) -> DataFrame:
    """(search, rank, review_id, score): the ``most`` best reviews of each search, by BM25 in the index under ``folder``.

    A search finds reviews with at least one of its words; case, order and repeats of its
    words don't matter. Equal scores are ordered by review_id.
    """
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string")
    words = F.array_distinct(word_tokens(norm_text(F.col("search"))))
    # As many rows as the caller's searches have words: as literals they reach the Parquet filters.
    pairs = [tuple(row) for row in asked.select("search", F.explode(words)).collect()]
    asked = spark.createDataFrame(pairs, "search string, token string")
    wanted = F.col("token").isin(sorted({token for _, token in pairs}))
    total, mean_length = spark.read.parquet(f"{folder}/totals").first()
    having = F.col("n_reviews")
    terms = (spark.read.parquet(f"{folder}/terms").where(wanted)
             .select("token", F.log(1 + (F.lit(total) - having + 0.5) / (having + 0.5)).alias("rarity")))
    marked_down = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length))
    share = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + marked_down)
    found = (spark.read.parquet(f"{folder}/postings").where(wanted).join(terms.join(asked, "token"), "token")
             .groupBy("search", "review_id").agg(F.round(F.sum(share), 6).alias("score")))
    order = [F.col("score").desc(), F.col("review_id").asc()]
    return top_k_per_group(found, ["search"], order, most, salt_on=["review_id"]).select("search", "rank", "review_id", "score")
