"""Judge URLs by rules, and beyond the rules by a tree of path templates for each host.

Segments of a path are merged into a wildcard where they vary, and branches that behave
alike are merged too. A template is rejected if its own labelled pages are mostly bad;
with few labels it leans on the template above, and without any it is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.tables import read, stored

# (verdict, host and path prefix): a rule fits its host and all subdomains.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
# Levels of a template tree.
DEPTH = 6
# So many different segments in one place are a variable, not a choice.
MANY = 12
# A segment with a digit is a variable wherever it stands.
VARIABLE = r"[0-9]"
SMOOTHING = 5.0
BLOCK_SHARE = 0.5
# The share of bad pages on a host of which nothing is known.
PRIOR = 0.2
# Branches are alike if their shares of bad pages differ by less than this many standard errors.
ALIKE = 2.0

# Markup, and the symbols that stand for or hide letters in spam.
TAG = r"<[^<>]*>"
NOT_SYMBOL = r"[^#*$%]+"
# A page is bad if more than this share of its text, blanks aside, is such symbols.
SYMBOL_SHARE = 0.03


def page_labels(pages: DataFrame) -> DataFrame:
    """(page_id, bad) for every page, by its html alone: 1 if it has no text or is full of symbols, else 0."""
    text = F.regexp_replace(F.coalesce("html", F.lit("")), TAG, " ")
    size, symbols = F.length(F.regexp_replace(text, r"\s+", "")), F.length(F.regexp_replace(text, NOT_SYMBOL, ""))
    return pages.select("page_id", ((size == 0) | (symbols > size * SYMBOL_SHARE)).cast("int").alias("bad"))


def host(url: Column) -> Column:
    """From the first :// up to / ? # or the end, A-Z in lower case; empty without a ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to ? # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_columns(rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits (host, path), and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def templates(counts: DataFrame, most: int) -> DataFrame:
    """``counts`` (host, segments, n, bad, good: a row for each distinct path) with ``levels``: the node
    of the template tree at each depth, from the host down.

    Level by level, a segment becomes * if it has a digit or its place under the same parent
    has ``MANY`` values or more. Of the values left, those whose labelled pages have like
    shares of bad ones become one branch, {bad}, {good} or {mixed}; unlabelled ones keep
    their names. The segments from the ``most``-th on count as one.
    """
    now = counts.withColumn("node", F.col("host")).withColumn("levels", F.array("host"))
    for depth in range(most):
        last = F.array_join(F.slice("segments", depth + 1, 1 << 20), "/") if depth == most - 1 else F.get("segments", F.lit(depth))
        now = now.withColumn("segment", F.when(F.size("segments") > depth, F.when(last.rlike(VARIABLE), "*").otherwise(last)))
        values = now.where("segment IS NOT NULL").groupBy("node", "segment").agg(F.sum("bad").alias("b"), F.sum("good").alias("g"))
        places = values.groupBy("node").agg(F.count("*").alias("kinds"), F.sum("b").alias("pb"), F.sum("g").alias("pg"))
        share = (F.col("pb") + 1) / (F.col("pb") + F.col("pg") + 2)
        labelled = F.col("b") + F.col("g")
        off = (F.col("b") / labelled - share) / F.sqrt(share * (1 - share) / labelled)
        branch = (F.when((F.col("kinds") >= MANY) | (F.col("segment") == "*"), "*").when(labelled == 0, F.col("segment"))
                  .when(off >= ALIKE, "{bad}").when(off <= -ALIKE, "{good}").otherwise("{mixed}"))
        named = values.join(places, "node").select("node", "segment", branch.alias("branch"))
        now = now.join(named, ["node", "segment"], "left").withColumn("node", F.concat_ws("/", "node", "branch"))
        now = stored(now.withColumn("levels", F.when(F.col("branch").isNull(), F.col("levels"))
                                    .otherwise(F.array_append("levels", F.col("node")))).drop("segment", "branch"), "templates")
        if now.where(F.size("segments") > depth + 1).isEmpty():
            break
    return now


def judged(pages: DataFrame, labels: DataFrame | None = None, rules: tuple[tuple[str, str], ...] = RULES,
           depth: int = DEPTH) -> DataFrame:
    """``pages`` with host, path, rule, template, bad_share and verdict (allow or block).

    Labelled pages are those in ``labels`` (page_id, bad 0 or 1) or, without that table,
    those that a rule decides. A template's share of bad pages is smoothed with that of the other
    pages under its parent, and the host's with ``PRIOR``, so each label counts once. The longest
    fitting rule gives the verdict; else a page is blocked if its template has more bad than good
    labelled pages of its own and its share exceeds ``BLOCK_SHARE``. A null
    url or one without :// has an empty host and path. Columns of these names are replaced.
    Templates are ``depth`` segments deep; what follows in longer paths counts as one segment.
    """
    rule, decided = rule_columns(rules)
    pages = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    pages = pages.withColumns({"rule": rule, "verdict": decided})
    known = pages.select("page_id", "host", "path", (F.col("verdict") == "block").cast("int").alias("bad"))
    if labels is not None:
        known = known.drop("bad").join(labels.groupBy("page_id").agg(F.max("bad").alias("bad")), "page_id", "left")
    # One row for each distinct path with digits struck out, so large hosts are small from here on.
    shape = F.regexp_replace("path", r"[^/]*[0-9][^/]*", "0")
    segments = F.array_remove(F.split("shape", "/"), "")
    counts = stored(known.groupBy("host", shape.alias("shape")).agg(
        F.count("*").alias("n"), F.count_if(F.col("bad") == 1).alias("bad"), F.count_if(F.col("bad") == 0).alias("good"))
        .withColumn("segments", segments), "paths")
    tree = templates(counts, depth)
    tree = tree.withColumn("template", F.element_at("levels", -1))
    own = F.col("at") == F.col("template")
    nodes = (tree.select(F.explode("levels").alias("at"), "template", "bad", "good").groupBy("at")
             .agg(F.sum("bad").alias("b"), F.sum("good").alias("g"),
                  F.sum(F.when(own, F.col("bad")).otherwise(0)).alias("own_b"), F.sum(F.when(own, F.col("good")).otherwise(0)).alias("own_g")))
    steps = (tree.select("host", "shape", F.posexplode("levels").alias("depth", "at")).join(nodes, "at").groupBy("host", "shape")
             .agg(F.sort_array(F.collect_list(F.struct("depth", "b", "g", "own_b", "own_g", "at"))).alias("steps")))
    last = F.element_at("steps", -1)
    # What each level has besides the next one, and at the end the template's own pages.
    below = F.concat(F.transform(F.slice("steps", 2, depth + 1), lambda x: F.struct(x["b"].alias("b"), x["g"].alias("g"))),
                     F.array(F.struct(last["own_b"].alias("b"), last["own_g"].alias("g"))))
    rest = F.zip_with("steps", below, lambda x, y: F.struct((x["b"] - y["b"]).alias("b"), (x["g"] - y["g"]).alias("g")))
    smoothed = F.aggregate(F.concat(rest, F.slice(below, -1, 1)), F.lit(PRIOR),
                           lambda above, x: (x["b"] + SMOOTHING * above) / (x["b"] + x["g"] + SMOOTHING))
    shares = steps.select(F.col("host").alias("_host"), F.col("shape").alias("_shape"), smoothed.alias("bad_share"),
                          last["at"].alias("template"), (last["own_b"] > last["own_g"]).alias("_bad"))
    joined = pages.drop("bad_share", "template").join(
        shares, (F.col("host") == F.col("_host")) & (shape == F.col("_shape")), "left").drop("_host", "_shape")
    return joined.withColumn("verdict", F.coalesce(
        "verdict", F.when(F.col("_bad") & (F.col("bad_share") > BLOCK_SHARE), "block").otherwise("allow"))).drop("_bad")


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the URL of every page. Templates are judged by the html of their pages, not by the rules."""
    pages = read(spark, base, "pages")
    return judged(pages.select("page_id", "url"), page_labels(pages)).select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share")
