"""Streaming jobs on small files that arrive one after another."""

import datetime as dt
import os

from reviewflow.sources.tables import SCHEMAS
from reviewflow.streaming import jobs

DAY = dt.datetime(2024, 3, 1, 12, 0)


def review(number, reviewer, minutes, loaded, category="Books", rating=4.0, product="P1"):
    """A made-up warehouse row, reviewed ``minutes`` after noon and loaded on day ``loaded``."""
    return {"review_id": number, "product_id": product, "reviewer_id": reviewer, "category": category, "rating": rating,
            "review_time": DAY + dt.timedelta(minutes=minutes), "ingested_at": DAY + dt.timedelta(days=loaded)}


def arrive(spark, folder, number, rows):
    """Add ``rows`` to ``folder`` as the files of one arrival."""
    df = spark.createDataFrame([], SCHEMAS["review_records"])
    rows = spark.createDataFrame([tuple(r.get(c) for c in df.columns) for r in rows], df.schema)
    staging = os.path.join(os.path.dirname(folder), f"staging-{number}")
    rows.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = next(n for n in os.listdir(staging) if n.startswith("part-"))
    os.replace(os.path.join(staging, part), os.path.join(folder, f"{number}.parquet"))


def test_daily_windows_count_the_first_valid_load(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    arrive(spark, src, 1, [review(1, "a", 0, 3, rating=1.0), review(1, "a", 0, 2, rating=5.0), review(1, "a", 0, 1, rating=9.0),
                           review(2, "b", 5, 2, category=" Books ", rating=2.0), review(3, "c", 5, 2, category=None)])
    jobs.run_daily_window_ratings(spark, src, out)
    # An edit of review 1, a new review, and one too late for a later run.
    arrive(spark, src, 2, [review(1, "a", 0, 9, rating=3.0), review(4, "d", 200 * 1440, 9, category="Toys")])
    jobs.run_daily_window_ratings(spark, src, out)
    arrive(spark, src, 3, [review(5, "e", 0, 10)])
    found = jobs.run_daily_window_ratings(spark, src, out).orderBy("window_start").collect()
    assert [(r["category"], r["n_reviews"], r["avg_rating"]) for r in found] == [("Books", 2, 3.5), ("Toys", 1, 4.0)]
    assert found[0]["window_end"] - found[0]["window_start"] == dt.timedelta(days=1)


def test_sessions_join_reviews_up_to_the_gap(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    arrive(spark, src, 1, [review(1, "a", 0, 2, product="P9"), review(1, "a", 0, 1), review(2, "a", 30, 1), review(3, "a", 61, 1, product="P2")])
    jobs.run_reviewer_sessions(spark, src, out)
    arrive(spark, src, 2, [review(4, "a", 70, 3, product="P3"), review(5, "b", 70, 3), review(2, "a", 30, 4, product="P8")])
    found = jobs.run_reviewer_sessions(spark, src, out)
    rows = {(r["reviewer_id"], (r["session_end"] - r["session_start"]).seconds // 60, r["n_reviews"], r["n_products"]) for r in found.collect()}
    assert rows == {("a", 60, 2, 1), ("a", 39, 2, 2), ("b", 30, 1, 1)}


def test_lines_of_large_files_keep_their_numbers(spark, tmp_path):
    src, out = tmp_path / "in", str(tmp_path / "out")
    (src / "dt=2024-01-01").mkdir(parents=True)
    lines = [f"line {i} " + "x" * (i % 50) if i % 7 else " " for i in range(1, 5001)]
    (src / "dt=2024-01-01" / "a.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (src / "b.json").write_bytes(b"\xef\xbb\xbffirst\r\n\r\nlast")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Blocks so small that the first file is read in many.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        jobs.run_file_ingest(spark, str(src), out)
        found = jobs.run_file_ingest(spark, str(src), out).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    wanted = [("dt=2024-01-01/a.json", i, line.rstrip()) for i, line in enumerate(lines, 1) if line.strip()]
    assert sorted(map(tuple, found)) == sorted(wanted + [("b.json", 1, "first"), ("b.json", 3, "last")])


def files_below(folder):
    return {name: len([f for f in os.listdir(os.path.join(folder, name)) if f.endswith(".parquet")])
            for name in os.listdir(folder) if "=" in name}


def test_averages_follow_edits_and_keep_a_current_table(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    arrive(spark, src, 1, [review(1, "a", 0, 1, rating=2.0), review(2, "b", 0, 1, rating=4.0), review(3, "c", 0, 1, category="Toys")])
    jobs.run_warehouse_category_averages(spark, src, out)
    arrive(spark, src, 2, [review(1, "a", 0, 2, rating=5.0), review(3, "c", 0, 2, category=None), review(2, "b", 0, 0, rating=1.0)])
    found = [tuple(r) for r in jobs.run_warehouse_category_averages(spark, src, out).collect()]
    assert found == [("Books", 2, 9.0, 4.5)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/current").collect()] == found
    assert spark.read.parquet(f"{out}/checkpoint/choices").count() == 6


def topic_file(spark, folder, number, rows):
    """Add made-up messages (topic, partition, offset, JSON text) to ``folder`` as the files of one arrival."""
    schema = SCHEMAS["topic_messages"]
    rows = [(None, text.encode(), topic, partition, offset, DAY, 0) for topic, partition, offset, text in rows]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def review_text(number, rating, day=1, product="P1", category="Books"):
    return (f'{{"review_id": {number}, "product_id": "{product}", "reviewer_id": "a", "category": "{category}", "rating": {rating}, '
            f'"event_time": "2024-03-{day:02d}T10:00:00Z"}}')


def test_alerts_name_products_with_enough_low_ratings(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    topic_file(spark, src, 1, [("reviews", 0, i, review_text(i, 1 + i % 2)) for i in range(4)])
    assert jobs.run_low_rating_alerts(spark, src, out).count() == 0
    topic_file(spark, src, 2, [("reviews", 0, 4, review_text(4, 2)), ("reviews", 0, 5, review_text(4, 2)), ("reviews", 0, 6, review_text(5, 1, day=2))])
    found = jobs.run_low_rating_alerts(spark, src, out, files_per_batch=8).collect()
    assert [(r["window_start"].day, r["product_id"], r["n_reviews"], r["avg_rating"]) for r in found] == [(1, "P1", 5, 1.6)]


def test_votes_meet_their_review_in_either_order(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    vote = '{{"vote_id": {}, "review_id": {}, "voter_id": "v", "helpful": true, "voted_at": "2024-{}T10:00:00Z"}}'
    topic_file(spark, src, 1, [("reviews", 0, 1, review_text(1, 4)), ("review-votes", 0, 1, vote.format(1, 2, "03-02"))])
    jobs.run_review_vote_join(spark, src, out)
    topic_file(spark, src, 2, [("reviews", 0, 2, review_text(2, 3)), ("review-votes", 0, 2, vote.format(2, 1, "03-31")),
                               ("review-votes", 0, 3, vote.format(3, 1, "04-01"))])
    found = jobs.run_review_vote_join(spark, src, out, files_per_batch=8).collect()
    assert sorted((r["vote_id"], r["review_id"], r["lag_hours"]) for r in found) == [(1, 2, 24.0), (2, 1, 720.0)]


def test_top_products_of_a_day_grow_with_later_files(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    topic_file(spark, src, 1, [("reviews", 0, i, review_text(i, 4, product=f"P{i % 4}")) for i in range(5)])
    jobs.run_top_products_daily(spark, src, out)
    topic_file(spark, src, 2, [("reviews", 0, i, review_text(i, 4, product="P3")) for i in (7, 8)])
    found = jobs.run_top_products_daily(spark, src, out, files_per_batch=8).orderBy("rank").collect()
    assert [(r["rank"], r["product_id"], r["n_reviews"]) for r in found] == [(1, "P3", 3), (2, "P0", 2), (3, "P1", 1)]


def test_topic_averages_take_the_smallest_offset_whenever_it_comes(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    topic_file(spark, src, 1, [("reviews", 1, 5, review_text(1, 2)), ("reviews", 0, 9, review_text(2, 4))])
    jobs.run_topic_category_averages(spark, src, out)
    topic_file(spark, src, 2, [("reviews", 0, 7, review_text(1, 5)), ("reviews", 1, 1, review_text(2, 1))])
    assert [tuple(r) for r in jobs.run_topic_category_averages(spark, src, out).collect()] == [("Books", 2, 9.0, 4.5)]
    assert spark.read.parquet(f"{out}/checkpoint/choices").count() == 4


def test_votes_count_once_and_stay_in_a_current_table(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    vote = '{{"vote_id": {}, "review_id": 7, "voter_id": "{}", "helpful": {}}}'
    topic_file(spark, src, 1, [("review-votes", 0, 5, vote.format(1, "a", "true")), ("review-votes", 0, 6, vote.format(2, "a", "true"))])
    jobs.run_vote_counts(spark, src, out)
    topic_file(spark, src, 2, [("review-votes", 0, 1, vote.format(1, "b", "false")), ("review-votes", 0, 8, vote.format(2, "c", "false"))])
    assert [tuple(r) for r in jobs.run_vote_counts(spark, src, out).collect()] == [(7, 1, 1, 2)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/current").collect()] == [(7, 1, 1, 2)]


def test_sessions_take_several_files_as_one_batch(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    # The second file lies 200 days behind the first. Read in one batch with it, it is not late.
    arrive(spark, src, 1, [review(1, "a", 200 * 1440, 1)])
    arrive(spark, src, 2, [review(2, "a", 0, 1)])
    arrive(spark, src, 3, [review(3, "a", 10, 1)])
    assert jobs.run_reviewer_sessions(spark, src, out, files_per_batch=3).count() == 2


def test_enriched_messages_take_several_files_as_one_batch(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    products = spark.createDataFrame([("P1", "Brand", "Books", 2.5)], "product_id string, brand string, main_category string, price double")
    for offset in range(3):
        topic_file(spark, src, offset, [("reviews", 0, offset, review_text(1, 4)), ("reviews", 0, offset + 10, review_text(2, 4, product="P2"))])
    found = jobs.run_enrich_products(spark, src, products, out, files_per_batch=3)
    assert sorted((r["offset"], r["brand"]) for r in found.collect()) == [(0, "Brand"), (1, "Brand"), (2, "Brand")]
    assert len(os.listdir(f"{out}/checkpoint/enriched/commits")) <= 4


def test_alerts_and_top_products_take_the_smallest_offset_whenever_it_comes(spark, tmp_path):
    src = str(tmp_path / "in")
    topic_file(spark, src, 1, [("reviews", 0, 10 + i, review_text(i, 1, product="P1")) for i in range(5)])
    alerts, top = str(tmp_path / "alerts"), str(tmp_path / "top")
    assert jobs.run_low_rating_alerts(spark, src, alerts).count() == 1
    jobs.run_top_products_daily(spark, src, top)
    # An earlier message says that review 0 is about another product.
    topic_file(spark, src, 2, [("reviews", 0, 1, review_text(0, 1, product="P2"))])
    assert jobs.run_low_rating_alerts(spark, src, alerts).count() == 0
    assert [r["n_reviews"] for r in spark.read.parquet(f"{alerts}/alerts").collect()] == [5]
    found = jobs.run_top_products_daily(spark, src, top).orderBy("rank").collect()
    assert [(r["product_id"], r["n_reviews"]) for r in found] == [("P1", 4), ("P2", 1)]


def test_votes_meet_the_review_of_smallest_offset(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    vote = '{"vote_id": 1, "review_id": 1, "voter_id": "v", "helpful": true, "voted_at": "2024-03-02T10:00:00Z"}'
    topic_file(spark, src, 1, [("reviews", 0, 5, review_text(1, 4)), ("review-votes", 0, 1, vote)])
    assert [r["rating"] for r in jobs.run_review_vote_join(spark, src, out).collect()] == [4.0]
    topic_file(spark, src, 2, [("reviews", 0, 2, review_text(1, 3))])
    assert [r["rating"] for r in jobs.run_review_vote_join(spark, src, out).collect()] == [3.0]


def test_warehouse_ingest_reads_messages_once_and_sets_rejects_aside(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    topic_file(spark, src, 1, [("reviews", 0, 1, review_text(1, 2)), ("reviews", 0, 2, "{"), ("reviews", 0, 3, review_text(2, 9))])
    assert jobs.run_topic_to_warehouse(spark, src, out, "t_rejects").count() == 1
    rejects = spark.read.parquet(f"{out}/quarantine").orderBy("offset").collect()
    assert [(r["offset"], r["reason"]) for r in rejects] == [(2, "undecodable"), (3, "out_of_range")]
    assert os.listdir(f"{out}/checkpoint") == ["table"]


def test_enriched_copies_of_a_later_file_count_once_without_a_state_store(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    products = spark.createDataFrame([("P1", "Brand", "Books", 2.5)], "product_id string, brand string, main_category string, price double")
    for arrival in (1, 2):
        topic_file(spark, src, arrival, [("reviews", 0, 7, review_text(1, 4))])
        assert jobs.run_enrich_products(spark, src, products, out).count() == 1
    assert not os.path.exists(f"{out}/checkpoint/enriched/state")


def test_daily_windows_drop_late_rows_without_a_state_store(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    arrive(spark, src, 1, [review(1, "a", 120 * 1440, 1)])
    jobs.run_daily_window_ratings(spark, src, out)
    # Exactly 120 days behind is in time, a minute more is late.
    arrive(spark, src, 2, [review(2, "b", 0, 2), review(3, "c", -1, 2)])
    assert sorted(r["n_reviews"] for r in jobs.run_daily_window_ratings(spark, src, out).collect()) == [1, 1]
    assert not os.path.exists(f"{out}/checkpoint/windows/state")


def test_sessions_remember_reviews_without_a_state_store(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    arrive(spark, src, 1, [review(1, "a", 0, 5, product="P5"), review(2, "a", 200 * 1440, 5)])
    jobs.run_reviewer_sessions(spark, src, out)
    arrive(spark, src, 2, [review(3, "a", 10, 6), review(2, "a", 200 * 1440, 4), review(4, "a", 200 * 1440 + 20, 6, product="P4")])
    found = jobs.run_reviewer_sessions(spark, src, out).orderBy("session_start").collect()
    assert [(r["n_reviews"], r["n_products"]) for r in found] == [(1, 1), (2, 2)]
    assert not os.path.exists(f"{out}/checkpoint/sessions/state")
