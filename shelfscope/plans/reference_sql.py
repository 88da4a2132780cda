"""Reference SQL (DuckDB dialect) for the deterministic jobs.

Each constant states, in plain SQL over the raw export tables (``product_info``,
``review_shard_1`` .. ``review_shard_5``, ``dashboard_views``), what one job
returns. The test suite runs them in DuckDB and compares with the Spark jobs.
They are independent restatements of the rules, not the Spark plans.
"""

from __future__ import annotations

from ..functions.parsing import NA_TOKENS

_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)


def _na(col: str) -> str:
    return f"CASE WHEN CAST({col} AS VARCHAR) IN ({_NA_LIST}) THEN NULL ELSE CAST({col} AS VARCHAR) END"


def _num(col: str) -> str:
    v = f"TRY_CAST(trim({col}) AS DOUBLE)"
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match(trim({col}), '{pattern}') AND isfinite({v}) THEN {v} END)"


def _time(col: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
    return f"(CASE WHEN regexp_full_match({col}, '{pattern}') THEN TRY_CAST({col} AS TIMESTAMP) END)"


def _clean(col: str) -> str:
    # DuckDB lower-cases U+0130 to a bare 'i'; full Unicode lower-casing gives 'i' and a combining dot.
    lowered = f"lower(replace(coalesce({col}, ''), chr(304), 'i' || chr(775)))"
    no_url = f"regexp_replace({lowered}, '(?:https?://|www\\.)[^\\t-\\r\\x1c-\\x20\\x85\\p{{Z}}]+', ' ', 'g')"
    no_tag = f"regexp_replace({no_url}, '<[^\\n]*?>', ' ', 'g')"
    return f"trim(regexp_replace({no_tag}, '[^a-z0-9]+', ' ', 'g'))"


_CAT = ["product_id", "product_name", "brand_name", "loves_count", "rating", "reviews", "price_usd",
        "primary_category", "secondary_category", "tertiary_category"]
_REV = ["product_id", "rating", "is_recommended", "submission_time", "review_text", "review_title",
        "product_name", "brand_name", "price_usd"]

RAW_CATALOGUE = (
    "SELECT CAST(row_order AS BIGINT) AS row_order, "
    + ", ".join(f"{_na(c)} AS {c}" for c in _CAT)
    + " FROM product_info"
)

_SHARDS = " UNION ALL BY NAME ".join(f"SELECT *, {i} AS shard FROM review_shard_{i}" for i in range(1, 6))
RAW_REVIEWS = (
    "SELECT CAST(row_order AS BIGINT) AS row_order, CAST(shard AS INTEGER) AS shard, "
    + ", ".join(f"{_na(c)} AS {c}" for c in _REV)
    + f" FROM ({_SHARDS})"
)

_PRODUCTS_CTE = f"""
raw_cat AS ({RAW_CATALOGUE}),
first_cat AS (SELECT * FROM raw_cat QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_order) = 1),
typed_cat AS (
  SELECT product_id, product_name, brand_name, {_num('loves_count')} AS loves_count, {_num('rating')} AS rating,
         {_num('reviews')} AS review_count, {_num('price_usd')} AS price_usd,
         primary_category, secondary_category, tertiary_category
  FROM first_cat),
kept_cat AS (SELECT * FROM typed_cat WHERE price_usd BETWEEN 1 AND 500),
products AS (
  SELECT product_id, product_name, coalesce(brand_name, 'Unknown') AS brand_name,
         coalesce(loves_count, 0) AS loves_count,
         coalesce(rating, (SELECT median(rating) FROM kept_cat)) AS rating,
         coalesce(review_count, 0) AS review_count, price_usd,
         coalesce(primary_category, 'Unknown') AS primary_category,
         coalesce(secondary_category, 'Unknown') AS secondary_category,
         coalesce(tertiary_category, 'Unknown') AS tertiary_category
  FROM kept_cat)"""

_REVIEWS_CTE = f"""
raw_rev AS ({RAW_REVIEWS}),
typed_rev AS (
  SELECT row_order, product_id, {_num('rating')} AS rating, {_num('is_recommended')} AS is_recommended,
         {_time('submission_time')} AS submission_time, review_text AS raw_text,
         {_clean('review_text')} AS review_text, coalesce(review_title, '') AS review_title,
         product_name, brand_name, {_num('price_usd')} AS price_usd
  FROM raw_rev),
screened_rev AS (
  SELECT * FROM typed_rev
  WHERE product_id IS NOT NULL AND rating IS NOT NULL AND raw_text IS NOT NULL AND length(review_text) > 10),
reviews AS (
  SELECT product_id, rating, is_recommended, submission_time, review_text, review_title, product_name,
         brand_name, price_usd,
         CAST(rating < 3 OR coalesce(is_recommended, 1) = 0 AS INTEGER) AS negative,
         CAST(CASE WHEN review_text = '' THEN 0 ELSE length(review_text) - length(replace(review_text, ' ', '')) + 1 END AS BIGINT) AS review_length
  FROM screened_rev
  QUALIFY row_number() OVER (PARTITION BY product_id, review_text ORDER BY row_order) = 1)"""

_FEATURES_CTE = _PRODUCTS_CTE + "," + _REVIEWS_CTE + """,
stats AS (
  SELECT product_id, count(*) AS review_volume, avg(rating) AS avg_review_rating,
         avg(negative) AS negative_rate, avg(review_length) AS avg_review_length
  FROM reviews GROUP BY product_id),
base AS (
  SELECT p.*, CAST(coalesce(s.review_volume, 0) AS BIGINT) AS review_volume,
         coalesce(s.avg_review_rating, p.rating) AS avg_review_rating,
         coalesce(s.negative_rate, 0.0) AS negative_rate,
         coalesce(s.avg_review_length, 0.0) AS avg_review_length,
         coalesce(1 - s.negative_rate, 1.0) AS positive_rate,
         ln(1 + p.price_usd) AS log_price,
         CASE WHEN p.review_count + 1 <> 0 THEN p.loves_count / (p.review_count + 1) END AS popularity_score
  FROM products p LEFT JOIN stats s USING (product_id)),
features AS (
  SELECT *, CAST(sum(review_volume) OVER (PARTITION BY brand_name) AS BIGINT) AS brand_total_reviews,
         avg(rating) OVER (PARTITION BY primary_category) AS category_avg_rating
  FROM base)"""

_STANDIN_CTE = _FEATURES_CTE + """,
topic_counts AS (
  SELECT product_id, split_part(review_text, ' ', 1) AS complaint_topic_name, count(*) AS review_count
  FROM reviews WHERE negative = 1 GROUP BY ALL),
top_topics AS (
  SELECT product_id, complaint_topic_name AS top_complaint_topic FROM topic_counts
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY review_count DESC, complaint_topic_name COLLATE "C") = 1),
scored AS (
  SELECT f.*, f.category_avg_rating AS predicted_rating, f.rating - f.category_avg_rating AS rating_gap,
         coalesce(t.top_complaint_topic, 'no_major_negative_topic') AS top_complaint_topic,
         coalesce(f.rating, 0) AS x1, ln(1 + coalesce(f.review_count, 0)) AS x2,
         coalesce(f.positive_rate, 0) AS x3, coalesce(f.negative_rate, 0) AS x4
  FROM features f LEFT JOIN top_topics t USING (product_id)),
bounds AS (SELECT min(x1) l1, max(x1) h1, min(x2) l2, max(x2) h2, min(x3) l3, max(x3) h3, min(x4) l4, max(x4) h4 FROM scored),
report AS (
  SELECT product_id, product_name, brand_name, loves_count, rating, review_count, price_usd, primary_category,
         secondary_category, tertiary_category, review_volume, avg_review_rating, negative_rate,
         avg_review_length, positive_rate, log_price, popularity_score, brand_total_reviews,
         category_avg_rating, predicted_rating, rating_gap, top_complaint_topic,
         0.4 * CASE WHEN h1 = l1 THEN 0 ELSE (x1 - l1) / (h1 - l1) END
         + 0.3 * CASE WHEN h2 = l2 THEN 0 ELSE (x2 - l2) / (h2 - l2) END
         + 0.2 * CASE WHEN h3 = l3 THEN 0 ELSE (x3 - l3) / (h3 - l3) END
         - 0.1 * CASE WHEN h4 = l4 THEN 0 ELSE (x4 - l4) / (h4 - l4) END AS quality_score,
         CASE WHEN negative_rate >= 0.25 AND rating_gap <= -0.25 THEN 'High'
              WHEN negative_rate >= 0.15 OR rating_gap <= -0.15 THEN 'Medium' ELSE 'Low' END AS risk_flag
  FROM scored, bounds)"""

_VIEW_MATCH_CTE = _STANDIN_CTE + """,
matches AS (
  SELECT v.view_id, r.*
  FROM dashboard_views v JOIN report r
    ON (coalesce(len(v.brands), 0) = 0 OR list_contains(v.brands, r.brand_name))
   AND (coalesce(len(v.categories), 0) = 0 OR list_contains(v.categories, r.primary_category))
   AND (coalesce(len(v.risk_flags), 0) = 0 OR list_contains(v.risk_flags, r.risk_flag)))"""

LOAD_RAW_CATALOGUE = RAW_CATALOGUE
LOAD_RAW_REVIEWS = RAW_REVIEWS

CLEAN_PRODUCTS = f"WITH {_PRODUCTS_CTE} SELECT * FROM products"

CLEAN_REVIEWS = f"WITH {_REVIEWS_CTE} SELECT * FROM reviews"

CLEAN_REVIEW_TEXT = (
    f"WITH raw_rev AS ({RAW_REVIEWS}), t AS (SELECT row_order, {_clean('review_text')} AS clean_text FROM raw_rev) "
    "SELECT row_order, clean_text, CAST(CASE WHEN clean_text = '' THEN 0 ELSE "
    "length(clean_text) - length(replace(clean_text, ' ', '')) + 1 END AS BIGINT) AS word_count FROM t"
)

PRODUCT_FEATURES = f"WITH {_FEATURES_CTE} SELECT * FROM features"

PREPARE_DATA = PRODUCT_FEATURES

RUN_COUNTS = (
    f"WITH {_PRODUCTS_CTE}, {_REVIEWS_CTE} "
    "SELECT (SELECT count(*) FROM products) AS n_products, (SELECT count(*) FROM reviews) AS n_reviews"
)

PRODUCT_REJECTIONS = f"""
WITH raw_cat AS ({RAW_CATALOGUE}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY row_order) AS k FROM raw_cat)
SELECT row_order, product_id, CASE WHEN k > 1 THEN 'duplicate' ELSE 'price' END AS reason
FROM ranked WHERE k > 1 OR NOT coalesce({_num('price_usd')} BETWEEN 1 AND 500, false)"""

REVIEW_REJECTIONS = f"""
WITH raw_rev AS ({RAW_REVIEWS}),
t AS (SELECT row_order, product_id, {_num('rating')} AS rating, review_text AS raw_text,
             {_clean('review_text')} AS review_text FROM raw_rev),
r AS (SELECT *, CASE WHEN product_id IS NULL THEN 'missing_product_id' WHEN rating IS NULL THEN 'missing_rating'
                     WHEN raw_text IS NULL THEN 'missing_text' WHEN length(review_text) <= 10 THEN 'short_text' END AS reason
      FROM t),
d AS (SELECT row_order, product_id,
             row_number() OVER (PARTITION BY product_id, review_text ORDER BY row_order) AS k
      FROM r WHERE reason IS NULL)
SELECT row_order, product_id, reason FROM r WHERE reason IS NOT NULL
UNION ALL SELECT row_order, product_id, 'duplicate' FROM d WHERE k > 1"""

STANDIN_TOPIC_COUNTS = f"WITH {_STANDIN_CTE} SELECT * FROM topic_counts"
STANDIN_TOP_TOPICS = f"WITH {_STANDIN_CTE} SELECT * FROM top_topics"
STANDIN_REPORT = f"WITH {_STANDIN_CTE} SELECT * FROM report"
PUBLISH_REPORT_CSV = STANDIN_REPORT

QUALITY_RANKING = (
    f"WITH {_STANDIN_CTE} SELECT CAST(row_number() OVER (ORDER BY quality_score DESC, product_id COLLATE \"C\") "
    "AS BIGINT) AS quality_rank, product_id, quality_score FROM report"
)

REPORT_FACETS = f"""
WITH {_STANDIN_CTE},
v AS (SELECT DISTINCT 'brand' AS facet, brand_name AS value FROM report WHERE brand_name IS NOT NULL
      UNION SELECT DISTINCT 'category', primary_category FROM report WHERE primary_category IS NOT NULL
      UNION SELECT DISTINCT 'risk', risk_flag FROM report WHERE risk_flag IS NOT NULL)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM v"""

VIEW_FILTERED_PRODUCTS = (
    f"WITH {_VIEW_MATCH_CTE} SELECT view_id, product_id, rating_gap, negative_rate, risk_flag, review_count, "
    "product_name FROM matches"
)

VIEW_KPIS = f"""
WITH {_VIEW_MATCH_CTE},
k AS (SELECT view_id, count(*) AS n, avg(rating) AS r, avg(negative_rate) AS nr, avg(quality_score) AS q
      FROM matches GROUP BY view_id)
SELECT v.view_id, CAST(coalesce(k.n, 0) AS BIGINT) AS product_count, k.r AS avg_rating,
       k.nr AS avg_negative_rate, k.q AS avg_quality_score
FROM dashboard_views v LEFT JOIN k USING (view_id)"""

VIEW_TOP_PRODUCTS = f"""
WITH {_VIEW_MATCH_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY quality_score DESC, product_id COLLATE "C") AS position
           FROM matches)
SELECT view_id, CAST(position AS INTEGER) AS position, product_id, product_name, brand_name, primary_category,
       price_usd, rating, negative_rate, rating_gap, top_complaint_topic, quality_score, risk_flag
FROM ranked WHERE position <= 20"""

VIEW_RISK_DISTRIBUTION = (
    f"WITH {_VIEW_MATCH_CTE} SELECT view_id, risk_flag, CAST(count(*) AS BIGINT) AS product_count "
    "FROM matches GROUP BY ALL"
)

VIEW_TOP_COMPLAINTS = f"""
WITH {_VIEW_MATCH_CTE},
c AS (SELECT view_id, top_complaint_topic AS topic, count(*) AS product_count FROM matches GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY product_count DESC, topic COLLATE "C") AS position FROM c)
SELECT view_id, CAST(position AS INTEGER) AS position, topic, CAST(product_count AS BIGINT) AS product_count
FROM ranked WHERE position <= 10"""

_STANDIN_PRED = f"WITH {_REVIEWS_CTE}, p AS (SELECT negative AS y, CAST(rating < 3 AS INTEGER) AS yhat FROM reviews)"

SENTIMENT_METRICS_STANDIN = _STANDIN_PRED + """,
c AS (SELECT count_if(yhat = 1 AND y = 1) AS tp, count_if(yhat = 1 AND y = 0) AS fp,
             count_if(yhat = 0 AND y = 1) AS fn FROM p)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision_negative,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall_negative,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_negative
FROM c"""

CLASSIFICATION_REPORT_STANDIN = _STANDIN_PRED + """,
c AS (SELECT CAST(count_if(yhat = 1 AND y = 1) AS DOUBLE) AS tp, CAST(count_if(yhat = 1 AND y = 0) AS DOUBLE) AS fp,
             CAST(count_if(yhat = 0 AND y = 1) AS DOUBLE) AS fn, CAST(count_if(yhat = 0 AND y = 0) AS DOUBLE) AS tn FROM p),
m AS (SELECT *, tp + fp + fn + tn AS n,
        CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
        CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0, tn + fp AS s0,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1, tp + fn AS s1 FROM c)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM m
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM m
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END, CAST(n AS BIGINT) FROM m
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM m
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END,
       CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END,
       CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END, CAST(n AS BIGINT) FROM m"""

REGRESSION_METRICS_STANDIN = f"""
WITH {_FEATURES_CTE},
e AS (SELECT rating AS y, rating - category_avg_rating AS err FROM features),
s AS (SELECT count(*) AS n, avg(abs(err)) AS mae, avg(err * err) AS mse, sum(err * err) AS sse,
             var_pop(y) * count(y) AS sst FROM e)
SELECT CAST(n AS BIGINT) AS n, mae, sqrt(mse) AS rmse,
       CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM s"""

MONTHLY_NEGATIVE_TREND = f"""
WITH {_REVIEWS_CTE}
SELECT product_id, CAST(date_trunc('month', submission_time) AS DATE) AS month, count(*) AS review_count,
       CAST(sum(negative) AS BIGINT) AS negative_count, sum(negative) / count(*) AS negative_rate
FROM reviews WHERE submission_time IS NOT NULL GROUP BY ALL"""

_BALANCE = f"""WITH {_REVIEWS_CTE}, c AS (SELECT negative, count(*) AS row_count FROM reviews GROUP BY negative)"""

BALANCED_CLASS_WEIGHTS = _BALANCE + """
SELECT negative, CAST(row_count AS BIGINT) AS row_count,
       (SELECT sum(row_count) FROM c) / ((SELECT count(*) FROM c) * row_count) AS weight
FROM c"""

_NUMERIC = ["price_usd", "log_price", "review_count", "review_volume", "negative_rate", "positive_rate",
            "popularity_score", "brand_total_reviews", "category_avg_rating", "avg_review_length"]

RATING_FEATURE_STATISTICS = f"WITH {_FEATURES_CTE}, " + ", ".join(
    f"s_{c} AS (SELECT '{c}' AS feature, CAST(median({c}) AS DOUBLE) AS med FROM features)" for c in _NUMERIC
) + " " + " UNION ALL ".join(
    f"SELECT feature, med AS median, avg(coalesce(CAST({c} AS DOUBLE), med)) AS mean, "
    f"stddev_pop(coalesce(CAST({c} AS DOUBLE), med)) AS std_pop FROM features, s_{c} GROUP BY feature, med"
    for c in _NUMERIC
)

_CATEGORICAL = ["brand_name", "primary_category", "secondary_category", "tertiary_category"]

CATEGORY_FEATURE_MODES = f"WITH {_FEATURES_CTE} " + " UNION ALL ".join(
    f"""(SELECT '{c}' AS feature, {c} AS mode, CAST(count(*) AS BIGINT) AS mode_count,
          CAST((SELECT count(DISTINCT {c}) FROM features) AS BIGINT) AS distinct_values
        FROM features WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} COLLATE "C" LIMIT 1)"""
    for c in _CATEGORICAL
)

INCREMENTAL_REVIEW_UPSERT = CLEAN_REVIEWS
STREAMING_REVIEW_CLEANING = CLEAN_REVIEWS
CATALOGUE_UPSERT = CLEAN_PRODUCTS
STREAMING_MONTHLY_NEGATIVES = MONTHLY_NEGATIVE_TREND

STREAMING_PRODUCT_REVIEW_STATS = f"""
WITH {_REVIEWS_CTE}
SELECT product_id, count(*) AS review_volume, avg(rating) AS avg_review_rating, avg(negative) AS negative_rate,
       avg(review_length) AS avg_review_length, 1 - avg(negative) AS positive_rate
FROM reviews GROUP BY product_id"""

_TERMS_CTE = f"""
{_REVIEWS_CTE},
docs AS (SELECT row_number() OVER () AS doc, product_id, review_text FROM reviews),
w AS (SELECT doc, list_filter(string_split(review_text, ' '), lambda x: length(x) >= 2) AS ws FROM docs),
t AS (SELECT doc, list_concat(ws, list_transform(range(1, len(ws)), lambda i: ws[i] || ' ' || ws[i + 1])) AS terms FROM w),
occ AS (SELECT doc, unnest(terms) AS term FROM t),
term_stats AS (SELECT term, count(DISTINCT doc) AS document_frequency, count(*) AS total_count FROM occ GROUP BY term),
n_docs AS (SELECT count(*) AS n FROM docs),
vocab AS (
  SELECT term, CAST(document_frequency AS BIGINT) AS document_frequency, CAST(total_count AS BIGINT) AS total_count,
         ln((1 + n) / (1 + document_frequency)) + 1 AS idf
  FROM term_stats, n_docs WHERE document_frequency >= 5
  ORDER BY total_count DESC, term LIMIT 15000)"""

SENTIMENT_VOCABULARY = f"WITH {_TERMS_CTE} SELECT * FROM vocab"

REVIEW_TFIDF = f"""
WITH {_TERMS_CTE},
tf AS (SELECT doc, term, count(*) AS c FROM occ JOIN vocab USING (term) GROUP BY doc, term),
wt AS (SELECT doc, term, c * idf AS w FROM tf JOIN vocab USING (term)),
nrm AS (SELECT doc, sqrt(sum(w * w)) AS nn FROM wt GROUP BY doc)
SELECT product_id, review_text, term, w / nn AS weight FROM wt JOIN nrm USING (doc) JOIN docs USING (doc)"""

BRAND_SCORECARD = f"""
WITH {_STANDIN_CTE},
b AS (SELECT brand_name, count(*) AS product_count, CAST(sum(review_volume) AS BIGINT) AS review_volume,
             avg(quality_score) AS avg_quality_score, avg(negative_rate) AS avg_negative_rate,
             count_if(risk_flag = 'High') AS high_risk_products, count_if(risk_flag = 'Medium') AS medium_risk_products
      FROM report GROUP BY brand_name),
t AS (SELECT brand_name, top_complaint_topic, count(*) AS n FROM report GROUP BY ALL),
m AS (SELECT brand_name, top_complaint_topic AS main_complaint_topic FROM t
      QUALIFY row_number() OVER (PARTITION BY brand_name ORDER BY n DESC, top_complaint_topic) = 1)
SELECT b.*, m.main_complaint_topic FROM b LEFT JOIN m USING (brand_name)"""
