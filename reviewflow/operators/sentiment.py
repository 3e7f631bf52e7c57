"""Whether a review is positive, learned from its words."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.text import norm_text, word_tokens
from reviewflow.session import stored

WORD_SLOTS = 1 << 18
REGULARISATION = 0.02


def _with_words(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("_words", word_tokens(norm_text(F.coalesce("review_text", F.lit("")))))


def learn(reviews: DataFrame, folder: str) -> None:
    """Fit ``reviews`` (review_text, positive) and store the model under ``folder``.

    A review counts each of its words once. Words share ``WORD_SLOTS`` slots by hash, so the
    model has the same size for any vocabulary.
    """
    words = HashingTF(inputCol="_words", outputCol="_slots", numFeatures=WORD_SLOTS, binary=True)
    judge = LogisticRegression(featuresCol="_slots", labelCol="_label", probabilityCol="_probability",
                               predictionCol="_prediction", rawPredictionCol="_raw", regParam=REGULARISATION)
    labelled = _with_words(reviews.select("review_text", F.col("positive").cast("double").alias("_label")))
    Pipeline(stages=[words, judge]).fit(stored(labelled.select("_words", "_label"), "labelled")).save(folder)


def score(reviews: DataFrame, folder: str) -> DataFrame:
    """``reviews`` with ``score``, the probability that the review is positive, by its text alone.

    A null text counts as an empty one.
    """
    judged = PipelineModel.load(folder).transform(_with_words(reviews))
    return judged.withColumn("score", vector_to_array("_probability")[1]).select(*reviews.columns, "score")
