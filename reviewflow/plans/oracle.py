"""Reference SQL (DuckDB dialect) stating what several reports return.

Each statement reads the stored tables registered as views under their own
names and is used by the tests to check the Spark plans.
"""

from __future__ import annotations

# Current valid reviews: latest load per review_id, finite rating in [1, 5], trimmed non-empty category.
_CURRENT_VALID = """
cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
cv AS (
  SELECT review_id, product_id, reviewer_id, regexp_replace(category, '^\\s+|\\s+$', '', 'g') AS category,
         rating, verified, review_time
  FROM cur
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 1 AND rating <= 5
    AND length(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) > 0
)
"""

AVG_RATING_PER_CATEGORY_SQL = f"""
WITH {_CURRENT_VALID}
SELECT category, count(*) AS n_reviews, sum(rating) AS rating_sum, sum(rating) / count(*) AS avg_rating
FROM cv GROUP BY category
"""

DISTINCT_REVIEWERS_PER_CATEGORY_SQL = f"""
WITH {_CURRENT_VALID}
SELECT category, count(DISTINCT reviewer_id) AS n_reviewers, count(*) AS n_reviews,
       count(*) / count(DISTINCT reviewer_id) AS reviews_per_reviewer
FROM cv GROUP BY category HAVING count(DISTINCT reviewer_id) >= 10
"""

RATING_DISTRIBUTION_SQL = f"""
WITH {_CURRENT_VALID}
SELECT category,
       count(*) FILTER (WHERE floor(rating) = 1) AS n_1, count(*) FILTER (WHERE floor(rating) = 2) AS n_2,
       count(*) FILTER (WHERE floor(rating) = 3) AS n_3, count(*) FILTER (WHERE floor(rating) = 4) AS n_4,
       count(*) FILTER (WHERE floor(rating) = 5) AS n_5, count(*) AS n_reviews,
       count(*) FILTER (WHERE floor(rating) = 5) / count(*) AS share_5
FROM cv GROUP BY category
"""

VERIFIED_RATING_GAP_SQL = f"""
WITH {_CURRENT_VALID}
SELECT category,
       count(*) FILTER (WHERE verified) AS n_verified, avg(rating) FILTER (WHERE verified) AS avg_verified,
       count(*) FILTER (WHERE NOT verified) AS n_unverified, avg(rating) FILTER (WHERE NOT verified) AS avg_unverified,
       avg(rating) FILTER (WHERE verified) - avg(rating) FILTER (WHERE NOT verified) AS gap
FROM cv GROUP BY category
"""

RATING_ROLLUP_SQL = f"""
WITH {_CURRENT_VALID},
r AS (
  SELECT category, rating, CAST(CASE grouping_id(category, rating) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
         count(*) AS n_reviews
  FROM cv GROUP BY ROLLUP (category, rating)
)
SELECT category, rating, level, n_reviews, n_reviews / (SELECT n_reviews FROM r WHERE level = 2) AS share FROM r
"""

MOST_REVIEWED_PRODUCTS_SQL = f"""
WITH {_CURRENT_VALID}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank, product_id,
       count(*) AS n_reviews, avg(rating) AS avg_rating
FROM cv GROUP BY product_id ORDER BY n_reviews DESC, product_id LIMIT 10
"""

TOP_REVIEWERS_SQL = f"""
WITH {_CURRENT_VALID}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, reviewer_id) AS INTEGER) AS rank, reviewer_id,
       count(*) AS n_reviews, count(DISTINCT product_id) AS n_products, avg(rating) AS avg_rating
FROM cv GROUP BY reviewer_id ORDER BY n_reviews DESC, reviewer_id LIMIT 10
"""

REVIEW_PRODUCT_JOIN_SQL = f"""
WITH {_CURRENT_VALID}
SELECT cv.review_id, cv.product_id, cv.rating, cv.category, p.brand, p.price, p.main_category,
       coalesce(cv.category = p.main_category, false) AS category_matches
FROM cv JOIN products p ON p.product_id = cv.product_id
"""

REVIEWER_CATEGORY_OVERLAP_SQL = f"""
WITH {_CURRENT_VALID},
per AS (
  SELECT reviewer_id, max(CASE WHEN category = 'Audio Gear' THEN 1 ELSE 0 END) AS in_a,
         max(CASE WHEN category = 'Kitchenware' THEN 1 ELSE 0 END) AS in_b, count(*) AS n
  FROM cv WHERE category IN ('Audio Gear', 'Kitchenware') GROUP BY reviewer_id
),
seg AS (
  SELECT CASE WHEN in_a = 1 AND in_b = 1 THEN 'both' WHEN in_a = 1 THEN 'only_a' ELSE 'only_b' END AS segment, n FROM per
)
SELECT s.segment, count(seg.segment) AS n_reviewers, CAST(coalesce(sum(seg.n), 0) AS BIGINT) AS n_reviews
FROM (VALUES ('both'), ('only_a'), ('only_b')) s(segment) LEFT JOIN seg ON seg.segment = s.segment
GROUP BY s.segment
"""

PRICE_BAND_RATINGS_SQL = f"""
WITH {_CURRENT_VALID},
b AS (
  SELECT cv.product_id, cv.rating,
         CASE WHEN p.price < 10 THEN '0-10' WHEN p.price < 25 THEN '10-25' WHEN p.price < 50 THEN '25-50'
              WHEN p.price < 100 THEN '50-100' ELSE '100+' END AS band
  FROM cv JOIN products p ON p.product_id = cv.product_id WHERE p.price IS NOT NULL AND p.price >= 0
)
SELECT band, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products, avg(rating) AS avg_rating
FROM b GROUP BY band
"""

KEYED_SNAPSHOT_SQL = """
WITH puts AS (SELECT row_key, family, qualifier, value, cell_ts, seq FROM review_cells WHERE op = 'Put'),
cd AS (SELECT row_key, family, qualifier, max(cell_ts) AS t FROM review_cells WHERE op = 'DeleteColumn'
       GROUP BY row_key, family, qualifier),
fd AS (SELECT row_key, family, max(cell_ts) AS t FROM review_cells WHERE op = 'DeleteFamily' GROUP BY row_key, family),
vis AS (
  SELECT p.row_key, p.family, p.qualifier, p.value, p.cell_ts, p.seq
  FROM puts p
  LEFT JOIN cd ON cd.row_key = p.row_key AND cd.family = p.family AND cd.qualifier = p.qualifier
  LEFT JOIN fd ON fd.row_key = p.row_key AND fd.family = p.family
  WHERE (cd.t IS NULL OR p.cell_ts > cd.t) AND (fd.t IS NULL OR p.cell_ts > fd.t)
)
SELECT row_key, family, qualifier, value, timezone('UTC', cell_ts) AS cell_ts FROM vis
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY cell_ts DESC, seq DESC) = 1
"""

TOPIC_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n_messages,
       max("offset") - min("offset") + 1 - count(*) AS n_missing,
       CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS n_bytes,
       timezone('UTC', min("timestamp")) AS min_ts, timezone('UTC', max("timestamp")) AS max_ts,
       count(*) FILTER (WHERE key IS NULL) AS n_null_keys, count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM d GROUP BY topic, "partition"
"""

PRODUCTS_REVIEWED_TOGETHER_SQL = """
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
p AS (SELECT DISTINCT product_id, reviewer_id FROM cur),
n AS (SELECT product_id, count(*) AS n FROM p GROUP BY product_id),
c AS (
  SELECT a.product_id, b.product_id AS also_product_id, count(*) AS n_common
  FROM p a JOIN p b ON a.reviewer_id = b.reviewer_id AND a.product_id <> b.product_id
  GROUP BY ALL
),
s AS (
  SELECT c.*, n_common / (x.n + y.n - n_common) AS similarity
  FROM c JOIN n x ON x.product_id = c.product_id JOIN n y ON y.product_id = c.also_product_id
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, also_product_id) AS rank,
       also_product_id, n_common, similarity
FROM s WHERE n_common >= 2 AND similarity >= 0.1::DOUBLE
QUALIFY rank <= 5
"""

ORACLE_SQL = {
    "products_reviewed_together": PRODUCTS_REVIEWED_TOGETHER_SQL,
    "topic_summary": TOPIC_SUMMARY_SQL,
    "avg_rating_per_category": AVG_RATING_PER_CATEGORY_SQL,
    "distinct_reviewers_per_category": DISTINCT_REVIEWERS_PER_CATEGORY_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "verified_rating_gap": VERIFIED_RATING_GAP_SQL,
    "rating_rollup": RATING_ROLLUP_SQL,
    "most_reviewed_products": MOST_REVIEWED_PRODUCTS_SQL,
    "top_reviewers": TOP_REVIEWERS_SQL,
    "review_product_join": REVIEW_PRODUCT_JOIN_SQL,
    "reviewer_category_overlap": REVIEWER_CATEGORY_OVERLAP_SQL,
    "price_band_ratings": PRICE_BAND_RATINGS_SQL,
}
