"""Token counts of whole texts under a public tokenizer, without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.tables import read

BATCH_BYTES = 1 << 20
MEMO_PIECES = 400_000
# A byte-level BPE never joins a character with white space that follows it, so a
# text may be cut there: every piece is white space and then the run after it.
# (Python alone also takes the separators U+001C to U+001F for white space.)
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens of ``text`` under a byte-level BPE in the tokenizers library's format.

    Texts are cut at safe boundaries into pieces; each batch encodes the pieces it
    has not met before, at most ``BATCH_BYTES`` characters at a time, and keeps
    their lengths only. Special strings inside a text count as the library's
    default has it. Null and empty texts have no token.
    """

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(tokenizer_json)
        known: dict[str, int] = {}

        def learn(pieces: list[str]) -> None:
            for piece, encoding in zip(pieces, tokenizer.encode_batch_fast(pieces, add_special_tokens=False)):
                known[piece] = len(encoding)

        def lengths(texts: list[str | None]) -> list[int]:
            cut = [PIECE.findall(text) if text else [] for text in texts]
            new, size = [], 0
            for piece in {piece for pieces in cut for piece in pieces if piece not in known}:
                new.append(piece)
                size += len(piece)
                if size >= BATCH_BYTES:
                    learn(new)
                    new, size = [], 0
            learn(new)
            counts = [sum(map(known.__getitem__, pieces)) for pieces in cut]
            if len(known) > MEMO_PIECES:
                known.clear()
            return counts

        for column in columns:
            counts, group, size = [], [], 0
            for value in column:
                text = value.as_py()
                group.append(text)
                size += len(text or "")
                if size >= BATCH_BYTES:
                    counts += lengths(group)
                    group, size = [], 0
            yield pa.array(counts + lengths(group), pa.int64())

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Columns of these names in ``docs`` are replaced; rows are neither dropped nor merged.
    The tokenizer file is read once here and sent along, so executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        "n_tokens": token_count(F.col("text"), tokenizer_json),
    }).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document under the 50k byte-level BPE in ``TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read(spark, base, "documents").select("doc_id", "text")
    return with_token_counts(docs, file).select("doc_id", "n_bytes", "n_tokens", "over_limit")
