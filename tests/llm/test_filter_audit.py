import random
import re
from itertools import permutations

from reviewflow.llm import filter_audit
from reviewflow.llm.filter_audit import filter_interactions


def brute(docs, labels):
    """Rows of the audit from plain loops over documents and orders."""
    first, failing = {}, {}
    for i, text, _ in sorted(docs):
        first.setdefault(text or "", i)
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing[i] = {letter for letter, fails in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), first[text] < i)) if fails}
    rows = {}
    for part in {lang or "" for _, _, lang in docs}:
        ids = [i for i, _, lang in docs if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in failing[i]}
                redundant = sum(letter in failing[i] for i in ids) - len(gone)
                left -= gone
                total[letter] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), redundant, sum(failing[i] == {letter} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def audit(spark, docs, labels):
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, failed int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_interactions(frame, marks).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return {tuple(r)[:3]: list(r)[3:] for r in found.collect()}


def test_audit_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "PART_ROWS", 3)
    pick = random.Random(1)
    texts = [None, "", " ", "A" * 50, "a # b"] + [
        " ".join(pick.choice(["alpha", "Beta", "GAMMA", "x*y", f"w{k}"]) if pick.random() < share else f"w{k}" for k in range(n))
        for n in (99, 100, 140) for share in (0, 0.1, 0.3, 0.9)]
    docs = [(i, pick.choice(texts), pick.choice(["en", "de", None])) for i in range(300)]
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1])) for i in range(0, 330, 2)}
    assert audit(spark, docs, labels) == brute(docs, labels)


def test_documents_without_id_and_empty_tables(spark):
    docs = [(None, "a b", "en"), (None, "a b", "en"), (1, "a b", "en")]
    found = audit(spark, docs, {})
    assert len(found) == 600 and found["en", "ABCDE", 1][:2] == [0, 3] and found["en", "EABCD", 1][:2] == [3, 0]
    assert audit(spark, [], {1: (1, 1)}) == {}
