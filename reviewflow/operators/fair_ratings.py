"""Product ratings corrected for harsh and lenient reviewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.session import stored

# How strongly leanings and merits are pulled to zero, in reviews.
PULL = 5.0
# The largest error of an adjusted rating.
ERROR = 1e-5


def adjusted_ratings(reviews: DataFrame, pull: float = PULL, error: float = ERROR) -> DataFrame:
    """(product_id, n_reviews, avg_rating, adjusted_rating) for every product of ``reviews``.

    Every rating is taken as the mean of all, plus the reviewer's leaning, plus the product's
    merit. Leanings and merits minimise the squared errors plus ``pull`` times their own squares;
    the adjusted rating is mean plus merit. Leanings follow from merits, which leaves linear
    equations for the merits alone. They are solved by preconditioned conjugate gradients: each
    round passes merits to the reviewers and back, and only a few sums reach the driver. No
    eigenvalue of the equations is below ``pull``, so rounds end once what is left of the
    equations proves that no merit is off by more than ``error``.
    """
    ratings = stored(reviews.select("reviewer_id", "product_id", "rating"), "ratings")
    mean = ratings.agg(F.avg("rating")).first()[0]
    pairs = ratings.groupBy("reviewer_id", "product_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") - F.lit(mean)).alias("above"))
    pairs = stored(pairs, "pairs")

    def passed_on(leanings: DataFrame) -> DataFrame:
        """What the reviewers' leanings add to the ratings of each product."""
        return pairs.join(leanings, "reviewer_id").groupBy("product_id").agg(F.sum(F.col("n") * F.col("leaning")).alias("passed"))

    def answered(value: Column) -> Column:
        return (F.sum(value) / (F.sum("n") + pull)).alias("leaning")

    weight = F.col("n") + pull
    products = pairs.groupBy("product_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("above").alias("above"))
    alone = passed_on(pairs.groupBy("reviewer_id").agg(answered(F.col("above"))))
    # merit: the solution so far; rest: what the equations still lack; way: the direction of the next step.
    now = products.join(alone, "product_id").select(
        "product_id", "n", "total", F.lit(0.0).alias("merit"), (F.col("above") - F.col("passed")).alias("rest"))
    now = stored(now.withColumn("way", F.col("rest") / weight), "merits")

    def lacking(df: DataFrame) -> tuple[float, float]:
        square = F.col("rest") * F.col("rest")
        return tuple(x or 0.0 for x in df.agg(F.sum(square / weight), F.sum(square)).first())

    scaled, rest = lacking(now)
    while rest ** 0.5 > pull * error / 2:
        leanings = pairs.join(now.select("product_id", "way"), "product_id").groupBy("reviewer_id").agg(answered(F.col("n") * F.col("way")))
        moved = now.join(passed_on(leanings), "product_id").withColumn("effect", weight * F.col("way") - F.col("passed")).drop("passed")
        moved = stored(moved, "merits")
        step = scaled / moved.agg(F.sum(F.col("way") * F.col("effect"))).first()[0]
        now = moved.withColumns({"merit": F.col("merit") + step * F.col("way"), "rest": F.col("rest") - step * F.col("effect")}).drop("effect")
        before = scaled
        scaled, rest = lacking(now)
        now = now.withColumn("way", F.col("rest") / weight + scaled / before * F.col("way"))
    return now.select("product_id", F.col("n").alias("n_reviews"), (F.col("total") / F.col("n")).alias("avg_rating"),
                      (F.lit(mean) + F.col("merit")).alias("adjusted_rating"))
