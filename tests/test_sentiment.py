"""The sentiment model on texts made up for the test."""

import random

from reviewflow.operators import sentiment


def test_learns_from_words_and_scores_by_text_alone(spark, tmp_path):
    pick = random.Random(1)
    rows = []
    for i in range(600):
        positive = pick.random() < 0.6
        words = [f"w{pick.randrange(50)}" for _ in range(8)] + [pick.choice(["great", "Lovely"] if positive else ["awful", "broken"])]
        rows.append((i, positive, " ".join(words)))
    reviews = spark.createDataFrame(rows, "review_id long, positive boolean, review_text string")
    folder = str(tmp_path / "model")
    sentiment.learn(reviews.where("review_id % 5 > 0"), folder)
    held_out = [r for r in sentiment.score(reviews, folder).collect() if r["review_id"] % 5 == 0]
    share = sum(r[1] for r in rows) / len(rows)
    assert sum((r["score"] - r["positive"]) ** 2 for r in held_out) < 0.5 * share * (1 - share) * len(held_out)

    odd = spark.createDataFrame([(1, None), (2, ""), (3, "GREAT great"), (4, "great"), (5, "awful " * 20000)], "n long, review_text string")
    scores = {r["n"]: r["score"] for r in sentiment.score(odd, folder).collect()}
    assert scores[1] == scores[2] and scores[3] == scores[4] > 0.5 > scores[5]
    assert all(0 <= s <= 1 for s in scores.values())
