import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from reviewflow.llm import resampling
from reviewflow.llm.resampling import ranked, resampled


def grams(text):
    folded = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute(docs, target):
    raw, like = (Counter(crc32(g.encode()) % 10000 for text in texts for g in grams(text)[1]) for texts in (docs.values(), target))
    n_raw, n_like = sum(raw.values()) + 10000, sum(like.values()) + 10000
    gain = {b: math.floor(1000 * math.log((like[b] + 1) * n_raw / ((raw[b] + 1) * n_like))) for b in range(10000)}
    rows, scores = {}, []
    for i, text in docs.items():
        words, features = grams(text)
        weight = sum(gain[crc32(g.encode()) % 10000] for g in features)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows[i] = [len(features), weight, score, None]
        if len(words) >= 20:
            scores.append((-score, i))
    for rank, (_, i) in enumerate(sorted(scores)[:5 * len(scores) // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("piece", [1 << 20, 7])
def test_draw_matches_a_plain_count(spark, monkeypatch, piece):
    monkeypatch.setattr(resampling, "PIECE_BYTES", piece)
    pick = random.Random(2)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "don't", "A-B", "x9", "字", "\x1f", "Éİ"]
    docs = {i: " ".join(pick.choices(vocabulary, k=pick.choice([0, 1, 2, 19, 25, 60]))) for i in range(400)} | {1000: None, 1001: " \n"}
    target = [" ".join(pick.choices(vocabulary[:9], k=30)) for _ in range(20)] + [None]
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs.items()], "doc_id long, text string, rank int").repartition(7)
    found = resampled(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found.collect()} == brute(docs, target)


def test_ranks_over_many_segments_with_ties(spark):
    rows = [(i, i * 7919 % 50) for i in range(5000)]
    found = ranked(spark.createDataFrame(rows, "doc_id long, score long").repartition(13), 1200, segment_rows=300)
    want = {i: rank for rank, (_, i) in enumerate(sorted((-s, i) for i, s in rows), 1) if rank <= 1200}
    assert {r["doc_id"]: r["rank"] for r in found.collect()} == {i: want.get(i) for i, _ in rows}


def test_documents_without_id_or_any_rows(spark):
    frame = spark.createDataFrame([(None, "a b " * 30), (1, "a b " * 30)], "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in resampled(frame, frame.select("text")).collect()}
    assert found[None][2:] == (None, None) and found[1][1] is not None
    assert resampled(frame.limit(0), frame.select("text")).count() == 0
