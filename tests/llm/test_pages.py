import base64
import hashlib

from reviewflow.llm.url_filter import judged, page_labels
from reviewflow.llm.warc import read_records, write_archives


def test_archives_round_trip(spark, tmp_path):
    html = {4: "<p>same</p>", 2: "<p>same</p>", 3: None, 5: "", 6: "é" * 100_000, 7: "\r\n\r\nx"}
    pages = spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in html.items()], "page_id long, url string, html string")
    index = write_archives(pages, str(tmp_path))
    found = {r["page_id"]: r for r in read_records(index, str(tmp_path)).collect()}
    assert set(found) == set(html)
    for i, text in html.items():
        payload = (text or "").encode()
        assert found[i]["payload_bytes"] == len(payload)
        assert found[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {4: 2, 5: 3}
    assert {r["page_id"] for r in read_records(index.where("page_id = 6"), str(tmp_path)).collect()} == {6}


def test_rules_hosts_and_templates(spark):
    urls = ["http://Example.COM/en/1?x", "https://www.example.com/en/", "http://x.example.com/de", "http://a.net/fr/9#t", "http://b.net/es",
            None, "no scheme", "ftp://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in judged(pages).orderBy("page_id").collect()]
    assert found == [
        ("example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("x.example.com", "/de", "com/", "allow"), ("a.net", "/fr/9", "net/fr/", "block"), ("b.net", "/es", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("org", "", None, "allow")]


def test_templates_learn_from_labels(spark):
    pages = spark.createDataFrame([(i, f"http://h.org/{'ads' if i % 2 else 'news'}/{i}") for i in range(200)], "page_id long, url string")
    labels = pages.where("page_id < 100").selectExpr("page_id", "int(page_id % 2) AS bad")
    found = judged(pages, labels, rules=()).where("page_id >= 100").collect()
    assert all((r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in found)


def test_bad_pages_do_not_speak_against_other_templates_of_their_host(spark):
    urls = [f"http://a.net/{part}/{i}" for part in ("es", "fr", "en", "de") for i in range(9)] + ["http://a.net/", "http://b.net/es/1", "http://b.net/en/1"]
    found = judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r["url"] for r in found if r["verdict"] == "block"} == {u for u in urls if "/es/" in u or "/fr/" in u}


def test_large_ids_survive_beside_missing_ones(spark, tmp_path):
    first = 2 ** 60 + 1
    pages = spark.createDataFrame([(first, "u", "same"), (first + 2, "u", "same"), (None, None, "other"), (5, None, None)],
                                  "page_id long, url string, html string").coalesce(1)
    found = read_records(write_archives(pages, str(tmp_path)), str(tmp_path)).collect()
    assert {r["page_id"]: r["refers_to"] for r in found} == {first: None, first + 2: first, None: None, 5: None}
    assert read_records(write_archives(pages.limit(0), str(tmp_path)), str(tmp_path)).count() == 0


def test_templates_reach_as_deep_as_asked(spark):
    pages = spark.createDataFrame([(i, f"http://h.org/a/b/c/d/e/f/g/{'ads' if i % 2 else 'news'}/{i}") for i in range(100)],
                                  "page_id long, url string")
    labels = pages.where("page_id < 60").selectExpr("page_id", "int(page_id % 2) AS bad")
    found = judged(pages, labels, rules=(), depth=9).where("page_id >= 60").collect()
    assert all((r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in found)


def test_templates_are_rejected_for_what_their_pages_hold(spark):
    # Made-up pages: one branch of the host holds spam, the other clean text; most hosts have no bad branch.
    spam, clean = "<p>Ch%%%ap p***s n$$$w</p>", "<p style='width:100%'>A clean page, 5% off.</p>" + "<i>plain words</i> " * 9
    rows = [(i, f"http://a.org/deals/{i}", spam if i % 8 else clean) for i in range(40)]
    rows += [(100 + i, f"http://a.org/guides/{i}", clean if i % 8 else spam) for i in range(40)]
    rows += [(200, "http://b.org/one", spam), (201, "http://b.org/two", None), (202, None, spam), (203, "http://c.com/deals/1", spam)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    labels = {r["page_id"]: r["bad"] for r in page_labels(pages).collect()}
    assert all(labels[i] == (html != clean) for i, _, html in rows)
    found = {r["page_id"]: r["verdict"] for r in judged(pages, page_labels(pages)).collect()}
    assert found == {i: "block" if i < 100 else "allow" for i, _, _ in rows}
