import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reviewflow.llm.mixing import mixed, mixed_documents
from reviewflow.llm.quality import faults, with_quality
from reviewflow.llm.token_counts import with_token_counts

TEXTS = [None, "", " ", "a  b\n\n c", "x <|endoftext|> y", "It's 12 o'clock!\t\r\n  Ünï çødé 🙂🙂  ", "  x\x1c y\x1f",
         "no blanks" * 300, "one two three four one two three four one two three", "# a\n# a\n\n* b|c\n# a"]


def test_token_counts_equal_whole_text_encoding(spark, sf):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = TEXTS + [r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").where("doc_id % 10 = 0").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in with_token_counts(docs, file).collect():
        text = texts[row["doc_id"]] or ""
        assert row["n_bytes"] == len(text.encode())
        assert row["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False)), text[:80]


def test_faults_match_a_plain_count(spark, sf):
    texts = TEXTS + [r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").where("doc_id % 10 = 1").collect()]
    for row in faults(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(grams)
        repeated = {k for i, g in enumerate(grams) if often[g] > 1 for k in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_prefers_trusted_words_and_takes_empty_tables(spark):
    pick = random.Random(1)
    good = [(i, " ".join(f"good{pick.randrange(12)}" for _ in range(80))) for i in range(40)]
    junk = [(100 + i, " ".join(f"junk{pick.randrange(12)}" for _ in range(80))) for i in range(3)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    found = {r["doc_id"]: r["llr"] for r in with_quality(docs, docs.where("doc_id < 20").select("doc_id")).collect()}
    assert min(found[i] for i in range(40)) > max(found[i] for i in (100, 101, 102))
    assert with_quality(docs.limit(0), docs.limit(0).select("doc_id")).count() == 0


def test_every_trusted_text_counts(spark):
    # A single text has the word "rare": the one whose id has the greatest hash.
    rare = spark.range(30_000).orderBy(F.xxhash64("id").desc()).first()["id"]
    docs = spark.range(30_000).selectExpr("id AS doc_id", f"IF(id = {rare}, repeat('rare ', 60), 'plain words') AS text")
    odd = docs.where(F.col("doc_id") == rare).select(F.lit(50_007).cast("long").alias("doc_id"), "text")

    def ratio(trusted):
        return with_quality(docs.union(odd), trusted).where("doc_id = 50007").first()["llr"]
    assert ratio(docs) > ratio(docs.where(F.col("doc_id") != rare)) + 1


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 37 + 1), ["a", "b", "c", None][min(i % 11, 3)]) for i in range(3000)] + [(9000, None, "a"), (9001, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixed(docs).collect()
    assert len(found) == len(rows) and set(found) == set(mixed(docs.repartition(7)).collect())
    taken, target = Counter(), {}
    for r in found:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 37 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in found)) < 1
    assert mixed_documents(docs.limit(0)).count() == 0
