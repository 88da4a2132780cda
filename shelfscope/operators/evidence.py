"""Customers' own words behind each product's top complaint."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import to_number


def complaint_evidence(labelled: DataFrame, top_topics: DataFrame, products: DataFrame, raw: DataFrame,
                       count: int = 3) -> DataFrame:
    """Each product's ``count`` most helpful negative reviews on its top complaint, as they were written.

    ``labelled`` holds clean reviews with their complaint topic and the ``row_order`` of the
    raw line that each stands for; ``raw`` holds these lines with ``total_pos_feedback_count``.
    More helpful votes come first, then the earlier line; a missing count is 0.
    Reviews are chosen by their numbers alone, and only the chosen ones' texts are fetched.
    """
    wanted = top_topics.join(products.select("product_id"), "product_id", "left_semi")
    matching = (labelled.where("negative = 1").select("product_id", "row_order", "complaint_topic_name")
                .join(wanted, "product_id").where("complaint_topic_name = top_complaint_topic"))
    votes = raw.select("row_order", F.coalesce(to_number("total_pos_feedback_count"), F.lit(0.0)).alias("helpful_votes"))
    # Each task keeps its own leaders first, so a product with very many reviews is no burden.
    order = Window.partitionBy("product_id").orderBy(F.desc("helpful_votes"), "row_order")
    chosen = (matching.join(votes, "row_order").withColumn("position", F.row_number().over(order))
              .where(F.col("position") <= count))
    texts = raw.select("row_order", "review_title", "review_text")
    return texts.join(chosen.hint("shuffle_hash"), "row_order").select(
        "product_id", "position", "top_complaint_topic", "row_order", "helpful_votes", "review_title", "review_text")
