"""Per-product features built from clean products and clean reviews.

Review statistics are aggregated before they are joined (partial aggregation
makes a product with a third of all reviews cheap). Brand and category figures
are group-by aggregates joined back, not windows: a window would send every
product of a big brand through one task, while the aggregates are small and
adaptive execution broadcasts them after measuring their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import FEATURE_COLUMNS, PRODUCT_COLUMNS


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per product: review count, mean rating, negative share, mean length, positive share."""
    return (reviews.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("review_volume"),
                 F.avg("rating").alias("avg_review_rating"),
                 F.avg("negative").alias("negative_rate"),
                 F.avg("review_length").alias("avg_review_length"))
            .withColumn("positive_rate", 1 - F.col("negative_rate")))


def attach_review_stats(products: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join review statistics; unreviewed products get neutral defaults."""
    joined = products.join(stats, "product_id", "left")
    return joined.select(
        *PRODUCT_COLUMNS,
        F.coalesce("review_volume", F.lit(0)).cast("bigint").alias("review_volume"),
        F.coalesce("avg_review_rating", "rating").alias("avg_review_rating"),
        F.coalesce("negative_rate", F.lit(0.0)).alias("negative_rate"),
        F.coalesce("avg_review_length", F.lit(0.0)).alias("avg_review_length"),
        F.coalesce("positive_rate", F.lit(1.0)).alias("positive_rate"),
    )


def group_figure(df: DataFrame, key: str, value, name: str) -> DataFrame:
    """Attach an aggregate of ``value`` over rows sharing ``key`` (NULL keys form one group)."""
    figure = df.groupBy(key).agg(value.alias(name))
    return df.join(figure, df[key].eqNullSafe(figure[key]), "left").drop(figure[key])


def product_features(products: DataFrame, reviews: DataFrame, materialize=None) -> DataFrame:
    """The 19-column feature table: catalogue fields, review statistics and derived features.

    The brand and category figures join the product table with aggregates of
    itself. ``materialize`` (for example a reliable checkpoint) is applied to
    that product-sized table first, so its upstream plan, which includes
    cleaning every review, runs once instead of once per branch.
    """
    base = attach_review_stats(products, review_stats(reviews))
    base = (base.withColumn("log_price", F.log1p("price_usd"))
            .withColumn("popularity_score", F.try_divide(F.col("loves_count"), F.col("review_count") + 1)))
    if materialize is not None:
        base = materialize(base)
    base = group_figure(base, "brand_name", F.sum("review_volume").cast("bigint"), "brand_total_reviews")
    base = group_figure(base, "primary_category", F.avg("rating"), "category_avg_rating")
    return base.select(*FEATURE_COLUMNS)


def model_negative_rate(features: DataFrame, scored_reviews: DataFrame) -> DataFrame:
    """Replace the rule-based negative rate by the mean model probability of each product's reviews."""
    rates = scored_reviews.groupBy("product_id").agg(F.avg("negative_probability").alias("_model_rate"))
    joined = features.join(rates, "product_id", "left")
    rate = F.coalesce("_model_rate", "negative_rate")
    return (joined.withColumn("negative_rate", rate)
            .withColumn("positive_rate", 1 - F.col("negative_rate"))
            .select(*FEATURE_COLUMNS))


def run_counts(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Row counts of the clean product and review tables, as one row."""
    n_products = products.agg(F.count(F.lit(1)).alias("n_products"))
    n_reviews = reviews.agg(F.count(F.lit(1)).alias("n_reviews"))
    return n_products.crossJoin(n_reviews)
