"""The corpus pipeline on made-up documents that call for each of its stages."""

import random

import corpus_pipeline


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice('bcdfgklmnprst')}{pick.choice('aeiou')}{pick.randrange(700)}" for _ in range(n))


def test_every_stage_does_its_work(spark, tmp_path):
    leaked, passage = prose("benchmark", 60), prose("passage", 70)
    rude = [f"you stupid idiot {prose(i, 30)} you pathetic idiot moron" for i in range(160)]
    clean = [prose(1000 + i, 60) for i in range(300)]
    texts = rude + clean + [clean[5], clean[6] + " more"] + [f"{prose(k, 40)} {passage} {prose(-k, 40)}" for k in (1, 2)]
    texts += [f"{prose('x', 50)} {leaked} {prose('y', 50)}", None, ""]
    rows = [(i, text, "en", "ab"[i % 2], len(text or ""), 7, 0.5) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, later int, score double"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i >= 160), int(i < 160)) for i in range(440)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left, ids = docs, []
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, str(tmp_path)).cache()
        assert set(docs.columns) <= set(left.columns), name
        ids.append({r["doc_id"] for r in left.select("doc_id").collect()})
    toxic_gone, single, cut, unleaked, mixed = ids
    assert toxic_gone == set(range(160, len(texts)))
    assert single == toxic_gone - {460, 461}
    assert cut == single and unleaked == cut - {464}
    assert mixed <= unleaked and len(mixed) > 0.7 * len(unleaked)
    assert left.where("later != 7 OR score != 0.5").count() == 0
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == left.count()
