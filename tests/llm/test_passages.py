import random

from reviewflow.llm.decontamination import leaks, without_leaks
from reviewflow.llm.repeated_passages import repeated_passages, without_repeated_passages


def words(seed, n):
    pick = random.Random(seed)
    return [f"w{pick.randrange(9000)}" for _ in range(n)]


def test_repeated_passages_are_found_whole_and_cut_once(spark):
    shared, short = words("shared", 55), words("short", 45)
    texts = {1: words(1, 30) + shared + words(2, 80), 2: words(3, 70) + shared, 3: words(4, 90) + short,
             4: short + words(5, 90), 5: shared}
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(6, None), (7, ""), (None, " ".join(shared))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r["doc_id"]: ([tuple(s) for s in r["spans"]], [tuple(s) for s in r["later"]]) for r in repeated_passages(docs).collect()}
    assert spans == {1: ([(30, 85)], []), 2: ([(70, 125)], [(70, 125)]), 5: ([(0, 55)], [(0, 55)])}
    left = {r["doc_id"]: r["text"] for r in without_repeated_passages(docs).where("doc_id IS NOT NULL").collect()}
    assert left[1] == " ".join(texts[1]) and left[2].split() == texts[2][:70]
    assert 5 not in left and left[6] is None and left[7] == "" and left[3] == " ".join(texts[3])


def test_benchmark_passages_are_found_with_small_edits(spark):
    item = " ".join(words("item", 40))
    edited = item.replace("w", "W", 3)[:100] + "x" + item[100:]
    rows = [(1, " ".join(words(1, 50)) + "\n" + item), (2, edited + " " + " ".join(words(2, 50))),
            (3, " ".join(words(3, 400))), (4, None), (5, ""), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (None, item), (11, "tiny")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in leaks(docs, benchmark).collect()} == {(1, 9), (2, 9), (None, 9)}
    assert {r["doc_id"] for r in without_leaks(docs, benchmark).collect()} == {3, 4, 5, None}
    assert without_leaks(docs, benchmark.limit(0)).count() == 6


def test_benchmark_items_with_a_letter_missing_at_the_edge_of_a_text(spark):
    item = " ".join(words("edge", 22))[:110]
    rest = " ".join(words("rest", 60))
    texts = [item[1:] + " " + rest, rest + " " + item[:-1], item[:50] + item[51:], item[1:], item[:-1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["edits"] for r in found} == {i: 1 for i in range(5)}


def test_any_excerpt_of_a_long_benchmark_item_is_found(spark):
    item = " ".join(words("long", 70))[:360]
    before, after = " ".join(words("before", 30)) + "\n", "\n" + " ".join(words("after", 30))
    docs = spark.createDataFrame([(i, before + item[i:i + 120] + after) for i in range(241)], "doc_id long, text string")
    found = leaks(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert len(found) == 241


def test_lines_repeated_in_a_row_are_one_whole_passage(spark):
    texts, runs = {}, {}
    for size in (1, 6, 12):
        run = (words(f"line {size}", size) * 300)[:300]
        texts |= {size: words(f"a{size}", 40) + run + words(f"b{size}", 40), 100 + size: words(f"c{size}", 60) + run + words(f"d{size}", 10)}
        runs |= {size: [(40, 340)], 100 + size: [(60, 360)]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in repeated_passages(docs).collect()} == runs


def test_a_passage_is_found_where_the_first_document_has_only_part_of_it(spark):
    texts, later = {}, {}
    for k in range(40):
        passage, part = words(f"passage {k}", 51), k % 3
        texts |= {3 * k: words(f"x{k}", 40) + passage[part:part + 49] + words(f"y{k}", 40),
                  3 * k + 1: words(f"z{k}", 30) + passage, 3 * k + 2: passage + words(f"v{k}", 30)}
        later |= {3 * k + 1: [], 3 * k + 2: [(0, 51)]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: [tuple(s) for s in r["later"]] for r in repeated_passages(docs).collect()} == later


def test_short_benchmark_items_are_found_only_as_they_are(spark):
    items = [(1, "Is the sky blue today?"), (2, "Yes, so"), (3, "")]
    texts = ["He asked: is the  SKY blue today? No.", "is the sky blue, today?", "yes,\nso", "Yes, so it is", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 10, 32, 0), (2, 2, 0, 7, 0)]


def fewest_edits(item, text):
    """Edits between ``item`` and the part of ``text`` most like it, by the full table of costs."""
    above = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
        above = row
    return min(above)


def test_benchmark_leaks_equal_a_full_alignment(spark):
    pick = random.Random(7)
    items = [(k, " ".join(words(f"item {k}", 30))[:size].strip()) for k, size in enumerate((44, 52, 63, 80, 100, 119))]
    texts = []
    for n in range(60):
        copy = list(items[n % len(items)][1])
        for _ in range(pick.randrange(13)):
            at = pick.randrange(len(copy))
            copy[at:at + 1] = pick.choice(["", "q", copy[at] + "z"])
        texts.append(" ".join(words(f"left {n}", n % 7) + ["".join(copy)] + words(f"right {n}", n % 5)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    wanted = {(n, k) for n, text in enumerate(texts) for k, item in items
              if fewest_edits(item, " ".join(text.split())) <= int(len(item) * 0.08)}
    assert {(r["doc_id"], r["item_id"]) for r in found} == wanted and 10 < len(wanted) < 60


def test_repeated_passages_equal_a_search_of_all_runs(spark):
    pick = random.Random(11)
    pool = [words(f"pool {k}", pick.randrange(40, 90)) for k in range(12)]
    texts = {}
    for n in range(40):
        text = []
        for k in range(pick.randrange(1, 4)):
            passage = pick.choice(pool)
            cut = pick.randrange(12)
            text += words(f"own {n} {k}", pick.randrange(30)) + passage[cut:len(passage) - pick.randrange(12)]
        texts[n] = text
    holders = {}
    for n, text in texts.items():
        for i in range(len(text) - 49):
            holders.setdefault(tuple(text[i:i + 50]), set()).add(n)
    wanted = {}
    for n, text in texts.items():
        inside = {i + j for i in range(len(text) - 49) if len(holders[tuple(text[i:i + 50])]) > 1 for j in range(50)}
        if inside:
            wanted[n] = inside
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in texts.items()], "doc_id long, text string")
    found = {r["doc_id"]: {i for s, e in r["spans"] for i in range(s, e)} for r in repeated_passages(docs).collect() if r["spans"]}
    assert found == wanted and len(wanted) > 10
