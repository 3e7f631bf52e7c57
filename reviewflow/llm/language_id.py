"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier a bit, over hashed character
n-grams, tells the languages with a 1 from those with a 0. A text gets the language whose
codeword loses least against all predicted bits, weighted by how reliable each bit is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.tables import read, sampled_keys
from reviewflow.llm.toxicity import held_out
from reviewflow.llm.word_hashes import MULTIPLIER

ORDERS = (1, 2, 3)
BITS = 15
BUCKETS = 1 << BITS
SAMPLE_DOCS = 20_000
CHUNK = 1 << 18
AMBIGUOUS = 0.8
SCALE = 8.0
NOT_LETTERS = re.compile(r"[\W\d_]+")


def buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's character n-grams, in chunks; digits and signs count as one blank."""
    clean = f" {NOT_LETTERS.sub(' ', text.lower())} "
    for start in range(0, len(clean) - 1, CHUNK):
        chars = np.frombuffer(clean[start:start + CHUNK + max(ORDERS) - 1].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        for n in ORDERS:
            total = np.full(max(0, len(chars) - n + 1), n, np.uint64)
            for i in range(n):
                total = total * np.uint64(1_000_003) + chars[i:i + len(total)]
            yield (total * MULTIPLIER >> np.uint64(64 - BITS)).astype(np.int64)


def codewords(languages: int) -> np.ndarray:
    """A row of bits for each language: all splits in two of up to five languages, and for more
    the rows of a Hadamard matrix without its constant column, which differ in half their bits."""
    if languages <= 5:
        splits = np.arange(1, 1 << max(1, languages - 1))
        return ((splits[None, :] << 1 >> np.arange(languages)[:, None]) & 1).astype(np.int8)
    size = 1 << int(np.ceil(np.log2(languages)))
    rows, columns = np.arange(languages)[:, None], np.arange(1, size)[None, :]
    return (np.bitwise_count(rows & columns) & 1).astype(np.int8)


class Model:
    """Codewords, the n-gram weights of each bit, and each bit's reliability."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages, self.codes = languages, codewords(len(languages))
        share = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
        ones = self.codes.T.astype(float)
        one = ones @ share / np.maximum(1, ones.sum(axis=1, keepdims=True))
        zero = (1 - ones) @ share / np.maximum(1, (1 - ones).sum(axis=1, keepdims=True))
        self.weights = (np.log(one + 1e-9) - np.log(zero + 1e-9)).T.astype(np.float32)
        # Mean margin of each language at each bit: bits that separate better weigh more.
        margin = (share @ self.weights) * (2 * self.codes - 1)
        self.reliability = np.maximum(margin.min(axis=0), 1e-3)
        self.reliability /= self.reliability.sum()

    def predict(self, text: str | None) -> dict:
        if not text or not any(map(str.isalpha, text)):
            return {"lang_pred": "und", "score": 0.0, "ambiguous": True}
        total, n = np.zeros(self.codes.shape[1]), 0
        for part in buckets(text):
            total += np.bincount(part, minlength=BUCKETS).astype(np.float32) @ self.weights
            n += len(part)
        margin = SCALE * total / max(1, n)
        loss = (np.logaddexp(0, -(2 * self.codes - 1) * margin) * self.reliability).sum(axis=1)
        chance = np.exp(-SCALE * (loss - loss.min()))
        chance /= chance.sum()
        best = int(chance.argmax())
        return {"lang_pred": self.languages[best], "score": float(chance[best]), "ambiguous": bool(chance[best] < AMBIGUOUS)}


def fit(docs: DataFrame) -> Model:
    """Learn from at most ``SAMPLE_DOCS`` of ``docs`` (doc_id, text, lang), chosen by hash. Counts are
    added up on the executors; the result has one row a language and bucket."""
    docs = docs.where("lang IS NOT NULL AND lang != 'und'")
    sample = docs.join(F.broadcast(sampled_keys(docs, "doc_id", SAMPLE_DOCS)), "doc_id").select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = np.zeros(BUCKETS, np.int64)
                for part in buckets(" ".join(texts.dropna())):
                    total += np.bincount(part, minlength=BUCKETS)
                used = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    rows = (sample.mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"]), rows["bucket"]] = rows["n"]
    return Model(languages, counts)


def with_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and ambiguous (score under ``AMBIGUOUS``).

    Texts that are null or have no letter are ``und`` with score 0, and so is every text
    if ``labelled`` has no language to learn. Columns of these names are replaced.
    """
    model = fit(labelled)
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "ambiguous": F.lit(True)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double, ambiguous boolean>")
    def predict(column: pa.Array) -> pa.Array:
        kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])
        return pa.array([shared.value.predict(text.as_py()) for text in column], kind)

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({name: F.col(f"_found.{name}") for name in ("lang_pred", "score", "ambiguous")}).drop("_found")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out fifth."""
    docs = read(spark, base, "documents").select("doc_id", "text", "lang")
    return with_language(docs.drop("lang"), docs.where(~held_out())).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")
