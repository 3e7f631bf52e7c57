"""Near-duplicate search against a brute-force Jaccard over all pairs of a small set."""

import itertools
import random

from reviewflow.operators.similarity import near_duplicates


def _shingles(text):
    w = " ".join(text.lower().split()).split(" ")
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_recall_and_precision(spark):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(60)]
    base = [" ".join(rng.choice(vocab) for _ in range(rng.randint(30, 80))) for _ in range(40)]
    texts = []
    for b in base:
        words = b.split(" ")
        texts.append(b)
        texts.append(" ".join(words + ["extra"]))                      # one word added
        texts.append(b.upper().replace(" ", "  "))                     # other case and spacing
        cut = words[: len(words) // 2] + [rng.choice(vocab) for _ in range(len(words) // 2)]
        texts.append(" ".join(cut))                                    # half rewritten
    texts.append("too short to count")
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "review_id long, review_text string")
    got = {(r.review_id_a, r.review_id_b): r.similarity for r in near_duplicates(df).collect()}
    sets = {i: _shingles(t) for i, t in rows if len(t.split()) >= 30}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    assert len(set(got) & set(want)) >= 0.95 * len(want)
    for pair, s in got.items():
        assert pair in want and abs(s - want[pair]) <= 0.05


def test_texts_are_split_once(spark):
    words = " ".join(f"w{i}" for i in range(40))
    df = spark.createDataFrame([(1, words), (2, words + " more")], "review_id long, review_text string")
    found = near_duplicates(df)
    assert [tuple(r)[:2] for r in found.collect()] == [(1, 2)]
    # Only signatures are left to compute in Python.
    assert "_sh(" not in found._jdf.queryExecution().toString()
