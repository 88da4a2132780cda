"""Column lists and output schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Catalogue columns the cleaning job needs, in export order.
CATALOGUE_COLUMNS = [
    "product_id", "product_name", "brand_name", "loves_count", "rating", "reviews",
    "price_usd", "primary_category", "secondary_category", "tertiary_category",
]

# Review columns the cleaning job needs.
REVIEW_COLUMNS = [
    "product_id", "rating", "is_recommended", "submission_time", "review_text",
    "review_title", "product_name", "brand_name", "price_usd",
]

CATEGORY_COLUMNS = ["primary_category", "secondary_category", "tertiary_category"]

PRODUCT_COLUMNS = [
    "product_id", "product_name", "brand_name", "loves_count", "rating", "review_count",
    "price_usd", "primary_category", "secondary_category", "tertiary_category",
]

CLEAN_REVIEW_COLUMNS = [
    "product_id", "rating", "is_recommended", "submission_time", "review_text",
    "review_title", "product_name", "brand_name", "price_usd", "negative", "review_length",
]

REVIEW_STAT_COLUMNS = [
    "review_volume", "avg_review_rating", "negative_rate", "avg_review_length", "positive_rate",
]

FEATURE_COLUMNS = PRODUCT_COLUMNS + REVIEW_STAT_COLUMNS + [
    "log_price", "popularity_score", "brand_total_reviews", "category_avg_rating",
]

SCORED_PRODUCT_COLUMNS = FEATURE_COLUMNS + ["predicted_rating", "rating_gap"]

REPORT_COLUMNS = SCORED_PRODUCT_COLUMNS + ["top_complaint_topic", "quality_score", "risk_flag"]

SCORED_REVIEW_COLUMNS = CLEAN_REVIEW_COLUMNS + ["negative_probability", "pred_negative"]

TOPIC_REVIEW_COLUMNS = SCORED_REVIEW_COLUMNS + ["complaint_topic_id", "complaint_topic_name"]

# Numeric and categorical inputs of the expected-rating model, in vector order.
RATING_NUMERIC_FEATURES = [
    "price_usd", "log_price", "review_count", "review_volume", "negative_rate",
    "positive_rate", "popularity_score", "brand_total_reviews", "category_avg_rating",
    "avg_review_length",
]
RATING_CATEGORICAL_FEATURES = ["brand_name", "primary_category", "secondary_category", "tertiary_category"]

NO_TOPIC = "no_major_negative_topic"
NON_NEGATIVE_TOPIC = "non_negative_review"
UNKNOWN = "Unknown"

_STRING = T.StringType()
_DOUBLE = T.DoubleType()
_LONG = T.LongType()

# Fixed schema of the published report, used to read it back without inference.
REPORT_SCHEMA = T.StructType(
    [T.StructField(name, _STRING) for name in ["product_id", "product_name", "brand_name"]]
    + [T.StructField(name, _DOUBLE) for name in ["loves_count", "rating", "review_count", "price_usd"]]
    + [T.StructField(name, _STRING) for name in CATEGORY_COLUMNS]
    + [T.StructField("review_volume", _LONG)]
    + [T.StructField(name, _DOUBLE) for name in [
        "avg_review_rating", "negative_rate", "avg_review_length", "positive_rate",
        "log_price", "popularity_score"]]
    + [T.StructField("brand_total_reviews", _LONG)]
    + [T.StructField(name, _DOUBLE) for name in ["category_avg_rating", "predicted_rating", "rating_gap"]]
    + [T.StructField("top_complaint_topic", _STRING), T.StructField("quality_score", _DOUBLE),
       T.StructField("risk_flag", _STRING)]
)
