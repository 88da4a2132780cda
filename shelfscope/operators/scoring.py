"""Scoring operators: complaint topics per product, min-max scaling, the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import QUALITY_WEIGHTS, risk_flag
from ..functions.text import first_word
from ..schema import NO_TOPIC, REPORT_COLUMNS, SCORED_PRODUCT_COLUMNS


def topic_counts(labelled: DataFrame, topic_col: str = "complaint_topic_name") -> DataFrame:
    """Negative reviews per (product, topic name)."""
    return (labelled.where(F.col("negative") == 1)
            .groupBy("product_id", F.col(topic_col).alias("complaint_topic_name"))
            .agg(F.count(F.lit(1)).alias("review_count")))


def first_word_topics(reviews: DataFrame) -> DataFrame:
    """Stand-in topic labelling: the first word of the cleaned text names the topic."""
    return reviews.withColumn("complaint_topic_name", first_word("review_text"))


def top_topic_per_product(counts: DataFrame) -> DataFrame:
    """Most frequent topic per product; ties go to the name first in code-point order.

    An aggregate (minimum of (-count, name)), not a window, so no product's
    topics need to meet in one sorted partition.
    """
    best = F.min(F.struct((-F.col("review_count")).alias("neg_count"), F.col("complaint_topic_name").alias("name")))
    return counts.groupBy("product_id").agg(best.alias("_best")).select(
        "product_id", F.col("_best.name").alias("top_complaint_topic"))


def minmax_scaled(df: DataFrame, columns: dict[str, object]) -> DataFrame:
    """Add min-max scaled copies of expressions over the whole table.

    ``columns`` maps an output name to a column expression. NULL counts as 0
    before scaling, and a column with no spread scales to 0 everywhere. The
    extremes come from one global aggregate joined back as a single row.
    """
    filled = {name: F.coalesce(expr, F.lit(0.0)).cast("double") for name, expr in columns.items()}
    with_inputs = df.select("*", *[expr.alias(f"_in_{name}") for name, expr in filled.items()])
    extremes = with_inputs.agg(*[agg for name in filled for agg in (
        F.min(f"_in_{name}").alias(f"_lo_{name}"), F.max(f"_in_{name}").alias(f"_hi_{name}"))])
    joined = with_inputs.crossJoin(F.broadcast(extremes))
    for name in filled:
        lo, hi, x = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_in_{name}")
        joined = joined.withColumn(name, F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)))
    return joined.drop(*[c for name in filled for c in (f"_in_{name}", f"_lo_{name}", f"_hi_{name}")])


def quality_score(df: DataFrame) -> DataFrame:
    """Weighted sum of scaled rating, log review count, positive and negative rate."""
    scaled = minmax_scaled(df, {
        "_mm_rating": F.col("rating"),
        "_mm_log_review_count": F.log1p("review_count"),
        "_mm_positive_rate": F.col("positive_rate"),
        "_mm_negative_rate": F.col("negative_rate"),
    })
    score = sum(F.lit(weight) * F.col(f"_mm_{name}") for name, weight in QUALITY_WEIGHTS.items())
    return scaled.withColumn("quality_score", score).drop(*[f"_mm_{n}" for n in QUALITY_WEIGHTS])


def product_intelligence(scored_products: DataFrame, top_topics: DataFrame, materialize=None) -> DataFrame:
    """The product-health report: top complaint topic, quality score and risk flag.

    Unranked; use :func:`ranked_report` or the ranking operator for order.
    Min-max scaling reads the table twice (extremes, then rows); ``materialize``
    is applied to the product-sized input first so its lineage runs once.
    """
    joined = scored_products.select(*SCORED_PRODUCT_COLUMNS).join(top_topics, "product_id", "left")
    with_topic = joined.withColumn("top_complaint_topic", F.coalesce("top_complaint_topic", F.lit(NO_TOPIC)))
    if materialize is not None:
        with_topic = materialize(with_topic)
    scored = quality_score(with_topic)
    return scored.withColumn("risk_flag", risk_flag("negative_rate", "rating_gap")).select(*REPORT_COLUMNS)


def ranked_report(report: DataFrame) -> DataFrame:
    """The report sorted best first, ties by product id (a range-partitioned global sort)."""
    return report.orderBy(F.desc("quality_score"), F.asc("product_id"))


def standin_scored_products(features: DataFrame) -> DataFrame:
    """Deterministic stand-in for the rating model: the category mean is the prediction."""
    return (features.withColumn("predicted_rating", F.col("category_avg_rating"))
            .withColumn("rating_gap", F.col("rating") - F.col("predicted_rating"))
            .select(*SCORED_PRODUCT_COLUMNS))


def rating_gap(df: DataFrame, prediction: str = "predicted_rating") -> DataFrame:
    """Actual minus predicted rating; negative means the product underperforms."""
    return df.withColumn("rating_gap", F.col("rating") - F.col(prediction))
