"""Table access, lineage cuts and bounded samples shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.session import fresh_dir

# Words are runs of characters other than blank, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
ARROW_BATCH_BYTES = "4m"
# At two numbers a row, about 30 MB.
MOST_BROADCAST_ROWS = 2_000_000


def use_small_batches(spark: SparkSession) -> None:
    """Bound what Spark hands to a Python worker at once by bytes, as texts differ much in length.

    The setting stays with the session, so that it also holds for results that run later.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back: later steps
    neither repeat its work nor depend on executors that may be lost."""
    use_small_batches(df.sparkSession)
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """A stored table of a few numbers a row, marked for broadcast if it has at most ``MOST_BROADCAST_ROWS``.

    Texts that are joined with it then need no shuffle. Larger tables are left to Spark.
    """
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST_ROWS else ids


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def sampled_keys(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` distinct values of ``key``, chosen by hash, so reruns agree.

    A first cut by hash keeps about twice as many as wanted, so that no task has
    to order more than that, however large ``df`` is.
    """
    keys = df.where(F.col(key).isNotNull()).select(key)
    share = min(1.0, 2.0 * most / max(1, keys.count()))
    return (keys.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) <= int(share * (1 << 30)))
            .distinct().orderBy(F.xxhash64(key), key).limit(most))


def joined_groups(rows: DataFrame, groups: DataFrame, key: str, copies: str) -> DataFrame:
    """``rows`` inner-joined with ``groups``, one row a ``key``, of which ``copies`` says how many rows have it.

    Groups with more than a thousandth of all rows, a thousand at most, are broadcast, so
    their rows stay where they are; no task gathers a large group.
    """
    total = groups.agg(F.sum(copies)).first()[0] or 0
    large = groups.where(F.col(copies) * 1000 > total)
    small = groups.where(F.col(copies) * 1000 <= total)
    others = rows.join(F.broadcast(large.select(key)), key, "left_anti")
    return rows.join(F.broadcast(large), key).unionByName(others.join(small, key))
