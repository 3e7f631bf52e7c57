from reviewflow.llm.language_id import with_language
from reviewflow.llm.toxicity import held_out, with_toxicity


def test_held_out_toxicity_accuracy(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    scored = with_toxicity(docs, labels.where(~held_out())).join(labels, "doc_id").where(held_out())
    right, n = scored.selectExpr("avg(int(predicted = toxic))", "count(*)").first()
    assert n > 20 and right > 0.9


def test_toxicity_without_labels_and_with_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in with_toxicity(docs, labels).collect()] == [0.0, 0.0, 0.0]


def test_held_out_language_accuracy(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text", "lang")
    found = with_language(docs, docs.where(~held_out())).where(held_out()).where("lang IS NOT NULL AND lang_pred != 'und'")
    assert found.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.9


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !", "de"), (4, "hello there", "en"), (5, "guten tag", "de"),
                                  (6, "½ ²", "en")],
                                 "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in with_language(docs, docs).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de", 6: "und"}
