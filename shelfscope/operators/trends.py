"""Trends of negative feedback over time.

Monthly figures are one grouped aggregate per (product, month). The rising-
feedback test works from those monthly rows only (products x months, far fewer
than reviews): running sums over each product's months and one aggregate per
product pick its change point; no review-level data is sorted per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_negative_trend(reviews: DataFrame) -> DataFrame:
    """Per (product, calendar month of submission): reviews, negatives and negative share.

    Late lines count in the month of their submission time; rows without a
    time are skipped.
    """
    dated = reviews.where(F.col("submission_time").isNotNull())
    month = F.trunc(F.to_date("submission_time"), "month").alias("month")
    return (dated.groupBy("product_id", month)
            .agg(F.count(F.lit(1)).alias("review_count"), F.sum("negative").cast("bigint").alias("negative_count"))
            .withColumn("negative_rate", F.col("negative_count") / F.col("review_count")))


def rising_negative_products(monthly: DataFrame, min_reviews: int = 20, min_increase: float = 0.10,
                             min_z: float = 3.0) -> DataFrame:
    """Products whose negative share rose after some month (a change point).

    For every product and every month boundary, the reviews before and from
    that month on are compared: their negative shares, the increase, and a
    two-proportion z statistic. The boundary with the largest z (ties to the
    earliest month) is the product's change point. ``rising`` holds when both
    sides have ``min_reviews`` reviews, the share grew by ``min_increase`` and z
    reaches ``min_z``. Every product with dated reviews gets one row.

    The running sums are windows over a product's monthly rows only, so even
    a product with a third of all reviews contributes one row per month.
    """
    by_month = Window.partitionBy("product_id").orderBy("month")
    whole = Window.partitionBy("product_id")
    m = monthly.select(
        "product_id", "month",
        (F.sum("review_count").over(by_month) - F.col("review_count")).alias("n1"),
        (F.sum("negative_count").over(by_month) - F.col("negative_count")).alias("k1"),
        F.sum("review_count").over(whole).alias("n"),
        F.sum("negative_count").over(whole).alias("k"),
    )
    n1, k1 = F.col("n1").cast("double"), F.col("k1").cast("double")
    n2, k2 = (F.col("n") - F.col("n1")).cast("double"), (F.col("k") - F.col("k1")).cast("double")
    p1, p2 = F.try_divide(k1, n1), F.try_divide(k2, n2)
    pooled = F.try_divide(F.col("k").cast("double"), F.col("n").cast("double"))
    spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    z = F.when(spread > 0, (p2 - p1) / spread).otherwise(F.lit(0.0))
    candidates = m.select("product_id", "month", F.col("n1").alias("earlier_reviews"), p1.alias("earlier_rate"),
                          (F.col("n") - F.col("n1")).alias("later_reviews"), p2.alias("later_rate"),
                          z.alias("z_score"), F.col("n").alias("review_count"))
    valid = candidates.where((F.col("earlier_reviews") >= min_reviews) & (F.col("later_reviews") >= min_reviews))
    best = valid.groupBy("product_id").agg(F.min(F.struct(
        (-F.col("z_score")).alias("neg_z"), F.col("month").alias("change_month"), "earlier_reviews", "earlier_rate",
        "later_reviews", "later_rate", "z_score")).alias("b"))
    products = monthly.groupBy("product_id").agg(F.sum("review_count").cast("bigint").alias("review_count"))
    out = products.join(best, "product_id", "left").select(
        "product_id", "review_count", F.col("b.change_month").alias("change_month"),
        F.col("b.earlier_reviews").cast("bigint").alias("earlier_reviews"), F.col("b.earlier_rate").alias("earlier_rate"),
        F.col("b.later_reviews").cast("bigint").alias("later_reviews"), F.col("b.later_rate").alias("later_rate"),
        F.col("b.z_score").alias("z_score"))
    rising = ((F.col("later_rate") - F.col("earlier_rate") >= min_increase) & (F.col("z_score") >= min_z))
    return out.withColumn("rising", F.coalesce(rising, F.lit(False)))


def complaint_theme_trends(labelled: DataFrame, products: DataFrame, topic_names: list[str]) -> DataFrame:
    """Per category and month: negative reviews, their count by topic id, and the commonest topic's name.

    ``labelled`` holds dated negative reviews with a ``complaint_topic_id``. Reviews are
    counted per product before they meet the catalogue, so a busy product joins as few rows.
    """
    month = F.trunc("submission_time", "month").alias("month")
    counts = labelled.groupBy("product_id", month, "complaint_topic_id").agg(F.count("*").alias("_n"))
    of_topic = [F.coalesce(F.sum(F.when(F.col("complaint_topic_id") == i, F.col("_n"))), F.lit(0)).cast("bigint")
                for i in range(len(topic_names))]
    monthly = (counts.join(products.select("product_id", "primary_category"), "product_id")
               .groupBy("primary_category", "month")
               .agg(F.sum("_n").cast("bigint").alias("negative_count"), F.array(*of_topic).alias("topic_counts")))
    first_largest = F.array_position("topic_counts", F.array_max("topic_counts")).cast("int")
    names = F.array(*[F.lit(name) for name in topic_names])
    return monthly.withColumn("top_complaint_topic", F.element_at(names, first_largest))
