"""Batch jobs over one export folder: loading, cleaning, features and reports.

Every job has the signature ``job(spark, folder) -> DataFrame``. ``folder``
holds the catalogue export, the review shards and the saved report views; jobs
that publish files write them under the session's shared output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, cleaning, evaluation, ranking, reports, scoring, trends
from ..operators import features as feature_ops
from ..schema import (CATALOGUE_COLUMNS, FEATURE_COLUMNS, RATING_NUMERIC_FEATURES, REPORT_COLUMNS, REPORT_SCHEMA,
                      REVIEW_COLUMNS)
from ..session import checkpoint, new_output_dir
from ..sources.exports import read_text_table, required_column_report
from ..sources.sinks import (metrics_document, read_csv, read_report, write_csv, write_json_record,
                             write_parquet)
from ..sources.versions import Run, VersionedTables
from .delivery import Delivery


# -- loading -----------------------------------------------------------------

def load_raw_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue export as text with missing-value tokens as NULL."""
    return Delivery(spark, folder).raw_products


def load_raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """All review shards as one text table, columns matched by name."""
    return Delivery(spark, folder).raw_reviews


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which required columns the catalogue and the review shards carry; fails on any gap."""
    layout = Delivery(spark, folder).layout
    return required_column_report(spark, layout.catalogue, layout.review_shards)


# -- cleaning and features ---------------------------------------------------

def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per catalogue product."""
    return Delivery(spark, folder).products


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One clean, labelled row per (product, cleaned review text)."""
    return Delivery(spark, folder, share=False).reviews


def clean_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text and word count of every raw review line."""
    return cleaning.review_text_features(Delivery(spark, folder).raw_reviews)


def product_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product features from clean products and clean reviews."""
    return Delivery(spark, folder, share=False).features


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the clean product and review tables."""
    d = Delivery(spark, folder, share=False)
    return feature_ops.run_counts(d.products, d.reviews)


def product_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue lines dropped by cleaning, with the reason."""
    return cleaning.product_rejections(Delivery(spark, folder).raw_products)


def review_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Review lines dropped by cleaning, with the first reason that applies."""
    return cleaning.review_rejections(Delivery(spark, folder).raw_reviews, materialize=checkpoint)


def publish_prepared(d: Delivery, out: str, materialize=checkpoint) -> dict[str, str]:
    """Write clean products (CSV), clean reviews and features (Parquet) under ``out``.

    Features are built from the clean reviews as written, so review cleaning
    runs once and the published tables agree with each other.
    """
    paths = {"products": f"{out}/clean_products.csv", "reviews": f"{out}/clean_reviews.parquet",
             "features": f"{out}/product_features.parquet"}
    write_csv(d.products, paths["products"])
    write_parquet(cleaning.clean_reviews(d.raw_reviews), paths["reviews"])
    written = d.spark.read.parquet(paths["reviews"])
    write_parquet(feature_ops.product_features(d.products, written, materialize=materialize), paths["features"])
    return paths


def prepare_data(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load, clean and build features; publish the three prepared tables; return the features.

    The tables appear together, as the next version under ``out``; a run that stops before
    leaves the last version in place. The returned rows are read from the new version.
    """
    d = Delivery(spark, folder, share=False)
    d.raw_products, d.raw_reviews  # validate both exports before anything is written
    tables = VersionedTables(spark, out or new_output_dir(spark, "prepare_data"))
    tables.publish(lambda run: publish_prepared(d, run.folder, run.keep_for_now))
    return tables.latest().read("product_features.parquet").select(*FEATURE_COLUMNS)


def publish_report_tables(run: Run, d: Delivery) -> None:
    """Write clean products, clean reviews, features and the model-free report as one version.

    Each table is built from the ones before it as written, so reviews are cleaned once.
    """
    products = run.write("clean_products", d.products)
    reviews = run.write("clean_reviews", cleaning.clean_reviews(d.raw_reviews))
    features = run.write("product_features", feature_ops.product_features(products, reviews, materialize=run.keep_for_now))
    topics = scoring.top_topic_per_product(scoring.topic_counts(scoring.first_word_topics(reviews)))
    run.write("report", scoring.product_intelligence(scoring.standin_scored_products(features), topics,
                                                     materialize=run.keep_for_now))


def approx_median_rating(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of catalogue ratings after deduplication and the price filter."""
    kept = cleaning.screened_products(Delivery(spark, folder).raw_products)
    return kept.agg(F.percentile_approx("rating", 0.5, accuracy).cast("double").alias("median_rating"))


def approx_feature_medians(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate medians of the ten numeric rating features (bounded memory)."""
    feats = Delivery(spark, folder, share=False).features
    row = feats.agg(*[F.percentile_approx(c, 0.5, accuracy).cast("double").alias(c) for c in RATING_NUMERIC_FEATURES])
    stack = ", ".join(f"'{c}', `{c}`" for c in RATING_NUMERIC_FEATURES)
    return row.selectExpr(f"stack({len(RATING_NUMERIC_FEATURES)}, {stack}) as (feature, median)")


def raw_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unreadable values in every required column of every export."""
    layout = Delivery(spark, folder).layout
    exports = {"catalogue": (layout.catalogue, CATALOGUE_COLUMNS)}
    exports |= {f"reviews_{i}": (path, REVIEW_COLUMNS) for i, path in enumerate(layout.review_shards, start=1)}
    tables = {source: (read_text_table(spark, path), columns) for source, (path, columns) in exports.items()}
    return audit.value_audit({source: (table, [c for c in columns if c in table.columns])
                              for source, (table, columns) in tables.items()})


# -- stand-in report and report queries --------------------------------------

def standin_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Negative reviews per product and first-word stand-in topic."""
    return Delivery(spark, folder, share=False).standin_topic_counts


def standin_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's most frequent stand-in topic."""
    return Delivery(spark, folder, share=False).standin_top_topics


def standin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Product-health report with deterministic stand-ins for the three models."""
    return Delivery(spark, folder).standin_report


def quality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every report product with its 1-based rank by quality score (ties by id)."""
    report = Delivery(spark, folder).standin_report.select("product_id", "quality_score")
    ranked = ranking.global_rank(report, [F.desc("quality_score"), F.asc("product_id")], "quality_rank")
    return ranked.select("quality_rank", "product_id", "quality_score")


def report_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct brands, categories and risk flags offered as filters."""
    return reports.report_facets(Delivery(spark, folder).standin_report)


def view_filtered_products(spark: SparkSession, folder: str) -> DataFrame:
    d = Delivery(spark, folder)
    return reports.view_filtered_products(d.standin_report, d.views)


def view_kpis(spark: SparkSession, folder: str) -> DataFrame:
    d = Delivery(spark, folder)
    return reports.view_kpis(d.standin_report, d.views)


def view_top_products(spark: SparkSession, folder: str) -> DataFrame:
    d = Delivery(spark, folder)
    return reports.view_top_products(d.standin_report, d.views)


def view_risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    d = Delivery(spark, folder)
    return reports.view_risk_distribution(d.standin_report, d.views)


def view_top_complaints(spark: SparkSession, folder: str) -> DataFrame:
    d = Delivery(spark, folder)
    return reports.view_top_complaints(d.standin_report, d.views)


def brand_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per-brand health summary of the model-free report."""
    return reports.brand_scorecard(Delivery(spark, folder).standin_report)


def publish_report(report: DataFrame, path: str) -> None:
    """Write the report ranked best first as one headed CSV data set."""
    write_csv(scoring.ranked_report(report.select(*REPORT_COLUMNS)), path)


def publish_report_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the stand-in report as CSV and return it as read back with the fixed schema."""
    path = f"{out or new_output_dir(spark, 'publish_report_csv')}/product_intel.csv"
    publish_report(Delivery(spark, folder).standin_report, path)
    return read_report(spark, path)


def dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report page of every saved view, from the published report: all panels as tagged rows.

    ``panel`` names the panel, ``view_id`` the saved view (NULL for the facets, which all
    views share) and ``row`` holds that panel's row as JSON.
    """
    report, views = checkpoint(publish_report_csv(spark, folder)), Delivery(spark, folder).views
    panels = {
        "facets": reports.report_facets(report).withColumn("view_id", F.lit(None).cast("bigint")),
        "kpis": reports.view_kpis(report, views),
        "top_products": reports.view_top_products(report, views),
        "risk_distribution": reports.view_risk_distribution(report, views),
        "risk_points": reports.view_filtered_products(report, views),
        "top_complaints": reports.view_top_complaints(report, views),
    }
    out = None
    for name, frame in panels.items():
        row = F.to_json(F.struct(*(c for c in frame.columns if c != "view_id")))
        tagged = frame.select(F.lit(name).alias("panel"), "view_id", row.alias("row"))
        out = tagged if out is None else out.unionByName(tagged)
    return out


# -- stand-in evaluations and run metrics ------------------------------------

def _low_ratings(reviews: DataFrame) -> DataFrame:
    """Labels, with 'rating below 3' as the prediction."""
    return reviews.select(F.col("negative").alias("label"), (F.col("rating") < 3).cast("int").alias("prediction"))


def _category_means(features: DataFrame) -> DataFrame:
    """Ratings, with the category's mean as the prediction."""
    return features.select(F.col("rating").alias("label"), F.col("category_avg_rating").alias("prediction"))


def sentiment_metrics_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Negative-class metrics with 'rating below 3' standing in for the classifier."""
    return evaluation.binary_metrics(_low_ratings(Delivery(spark, folder, share=False).reviews))


def classification_report_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class report with 'rating below 3' standing in for the classifier."""
    return evaluation.classification_report(_low_ratings(Delivery(spark, folder, share=False).reviews))


def regression_metrics_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Rating error metrics with the category mean standing in for the rating model."""
    return evaluation.regression_metrics(_category_means(Delivery(spark, folder, share=False).features))


def run_metrics_record(sentiment: DataFrame, rating: DataFrame, topic_names: DataFrame, counts: DataFrame,
                       model_type: str) -> DataFrame:
    """One flat metrics row; ``topic_names`` has (topic_id, topic_name) rows."""
    names = topic_names.agg(F.transform(F.array_sort(F.collect_list(F.struct("topic_id", "topic_name"))),
                                        lambda s: s["topic_name"]).alias("topic_names"))
    return (sentiment.select("f1_negative", "precision_negative", "recall_negative")
            .crossJoin(rating.select("mae", "rmse", "r2"))
            .withColumn("model_type", F.lit(model_type))
            .crossJoin(names).crossJoin(counts))


def run_metrics_standin(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Assemble the run metrics from stand-in evaluations; publish them as one JSON document."""
    d = Delivery(spark, folder)
    sentiment = evaluation.binary_metrics(_low_ratings(d.reviews))
    rating = evaluation.regression_metrics(_category_means(d.features))
    # Topic ids are positions of the distinct stand-in names in code-point order;
    # the number of distinct names is bounded by the vocabulary of first words.
    names = d.standin_top_topics.select(F.col("top_complaint_topic").alias("topic_name")).distinct()
    topics = names.agg(F.array_sort(F.collect_list("topic_name")).alias("n")).select(
        F.posexplode("n").alias("topic_id", "topic_name"))
    record = run_metrics_record(sentiment, rating, topics, feature_ops.run_counts(d.products, d.reviews), "standin")
    path = f"{out or new_output_dir(spark, 'run_metrics')}/metrics.json"
    write_json_record(metrics_document(record), path)
    doc = spark.read.json(path)
    return doc.select(
        F.col("sentiment.f1_negative").cast("double").alias("f1_negative"),
        F.col("sentiment.precision_negative").cast("double").alias("precision_negative"),
        F.col("sentiment.recall_negative").cast("double").alias("recall_negative"),
        F.col("rating.mae").cast("double").alias("mae"), F.col("rating.rmse").cast("double").alias("rmse"),
        F.col("rating.r2").cast("double").alias("r2"), F.col("rating.model_type").alias("model_type"),
        F.col("topic_names").cast("array<string>"), F.col("n_products").cast("bigint"),
        F.col("n_reviews").cast("bigint"))


# -- trends ------------------------------------------------------------------

def monthly_negative_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly review volume and negative share per product."""
    return trends.monthly_negative_trend(Delivery(spark, folder, share=False).reviews)


def rising_negative_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with their early and recent negative share and a rising flag."""
    return trends.rising_negative_products(
        trends.monthly_negative_trend(Delivery(spark, folder, share=False).reviews))


def read_published_report(spark: SparkSession, path: str) -> DataFrame:
    """The published report CSV at ``path`` with its fixed schema."""
    return read_csv(spark, path, REPORT_SCHEMA)
