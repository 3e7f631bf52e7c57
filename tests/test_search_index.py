"""Ranked search against scores computed one by one."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reviewflow.functions.text import token_times
from reviewflow.operators.search_index import build_index, search


def best(texts, wanted):
    words = {i: re.findall(r"\w+", (text or "").lower()) for i, text in texts.items()}
    words = {i: w for i, w in words.items() if w}
    mean = sum(map(len, words.values())) / len(words)
    scores = {}
    for token in set(re.findall(r"\w+", wanted.lower())):
        having = [i for i, w in words.items() if token in w]
        rarity = math.log(1 + (len(words) - len(having) + 0.5) / (len(having) + 0.5))
        for i in having:
            times = Counter(words[i])[token]
            scores[i] = scores.get(i, 0) + rarity * 2.2 * times / (times + 0.3 + 0.9 * len(words[i]) / mean)
    return sorted(((-round(s, 6), i) for i, s in scores.items()))[:10]


def test_search_equals_scores_one_by_one(spark, tmp_path):
    pick = random.Random(3)
    texts = {i: " ".join(f"w{int(60 * pick.random() ** 2)}" for _ in range(pick.randrange(1, 30))) for i in range(300)}
    texts |= {300: None, 301: "", 302: " .. ", 303: "Été, W1!", 304: "été w1", 305: "w3 " * 5000}
    folder = str(tmp_path / "index")
    build_index(spark.createDataFrame(list(texts.items()), "review_id long, review_text string"), folder)
    searches = ["w0 w5 w59", "W5, w59 w0; w0", "ÉTÉ", "w3", "unknown", "", " ".join(f"w{i}" for i in range(40))]
    found = {}
    for r in sorted(search(spark, folder, searches + searches[:1]).collect(), key=lambda r: r["rank"]):
        found.setdefault(r["search"], []).append((-r["score"], r["review_id"]))
    assert found[searches[0]] == found[searches[1]]
    for text in searches:
        wanted = best(texts, text)
        assert [i for _, i in found.get(text, [])] == [i for _, i in wanted], text
        assert all(abs(a - b) < 2e-6 for (a, _), (b, _) in zip(found.get(text, []), wanted))
    assert search(spark, folder, []).collect() == []


def test_index_of_no_texts(spark, tmp_path):
    folder = str(tmp_path / "index")
    build_index(spark.createDataFrame([(1, None)], "review_id long, review_text string"), folder)
    assert search(spark, folder, ["anything"]).collect() == []


def test_postings_are_counted_without_a_shuffle(spark):
    texts = spark.createDataFrame([(1, ["b", "a", "b"]), (2, []), (3, None), (4, ["c"])], "id int, tokens array<string>")
    found = texts.select("id", F.inline(token_times(F.col("tokens"))))
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1), (1, "b", 2), (4, "c", 1)]
    assert "Exchange" not in found._jdf.queryExecution().toString()
