import random

from reviewflow.llm.components import components
from reviewflow.llm.near_duplicates import near_duplicate_classes, without_near_duplicates


def words(seed, n):
    pick = random.Random(seed)
    return [f"w{pick.randrange(5000)}" for _ in range(n)]


def brute_classes(texts):
    """Classes by exact similarity of five-word shingles, over all pairs."""
    sets = {i: {tuple(t.lower().split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))}
            for i, t in texts.items() if t and t.split()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in texts}


def test_classes_match_all_pairs(spark):
    texts = {}
    for family in range(12):
        base = words(family, 120)
        for copy in range(8):
            new = list(base)
            for place in random.Random(f"{family}-{copy}").sample(range(120), copy % 4):
                new[place] = "changed"
            texts[len(texts)] = " ".join(new)
    texts |= {200: None, 201: "", 202: " \n", 203: "short text", 204: "short text", 205: "other text"}
    found = near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == brute_classes(texts)


def test_bucket_of_unlike_texts_with_a_common_start(spark):
    """Texts that share most words but not enough stay apart; a chain of likenesses is one class."""
    base = words("base", 100)
    texts = {i: " ".join(base[:60] + words(i, 40)) for i in range(30)}
    found = near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == brute_classes(texts)


def test_one_document_of_each_class_stays(spark):
    text = " ".join(words(1, 60))
    rows = [(3, text, "x"), (2, text, "y"), (2, text, "y"), (None, text, "z"), (7, None, None), (8, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "7", "8", "None"]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}
