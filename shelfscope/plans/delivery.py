"""One delivery of exports and the tables derived from it.

A ``Delivery`` builds each derived table once per job and hands the same
DataFrame to every consumer. Tables that several branches of one job read
(clean reviews, the product-level feature base, the report before scaling) are
materialised with a reliable checkpoint on shared storage, so the expensive
upstream work (text cleaning of every review) runs once per job and a lost
executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, features, scoring
from ..session import checkpoint
from ..sources.exports import ExportLayout, read_catalogue, read_review_shards, path_exists


class Delivery:
    """Lazily derived tables of one export folder (or an explicit layout).

    ``reviews`` stands in for the clean reviews if a job has them already.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, layout: ExportLayout | None = None,
                 share: bool = True, reviews: DataFrame | None = None):
        if layout is None:
            if folder is None:
                raise ValueError("give a folder or a layout")
            csv = path_exists(spark, f"{folder.rstrip('/')}/product_info.csv")
            layout = ExportLayout.in_folder(folder, ".csv" if csv else ".parquet")
        self.spark = spark
        self.layout = layout
        self.share = share
        if reviews is not None:
            self.reviews = reviews

    def _materialize(self, df: DataFrame) -> DataFrame:
        return checkpoint(df) if self.share else df

    @cached_property
    def raw_products(self) -> DataFrame:
        return read_catalogue(self.spark, self.layout.catalogue)

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return read_review_shards(self.spark, self.layout.review_shards)

    @cached_property
    def views(self) -> DataFrame:
        return self.spark.read.parquet(self.layout.views)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw_products)

    @cached_property
    def reviews(self) -> DataFrame:
        """Clean reviews; materialised when the job reads them in more than one branch."""
        return self._materialize(cleaning.clean_reviews(self.raw_reviews))

    @cached_property
    def features(self) -> DataFrame:
        return features.product_features(self.products, self.reviews, materialize=checkpoint)

    @cached_property
    def standin_topic_counts(self) -> DataFrame:
        return scoring.topic_counts(scoring.first_word_topics(self.reviews))

    @cached_property
    def standin_top_topics(self) -> DataFrame:
        return scoring.top_topic_per_product(self.standin_topic_counts)

    @cached_property
    def standin_report(self) -> DataFrame:
        scored = scoring.standin_scored_products(self.features)
        return scoring.product_intelligence(scored, self.standin_top_topics, materialize=checkpoint)
