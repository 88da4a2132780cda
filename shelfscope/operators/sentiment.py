"""Negative-review classifier: TF-IDF features and class-weighted logistic regression.

The objective is  sum_i w_i * logloss_i + ||b||^2 / (2C)  with an unpenalised
intercept and balanced class weights w. :mod:`.logistic` finds its minimum; the
fitted classifier is a Spark pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scoring import flag_probability
from ..schema import CLEAN_REVIEW_COLUMNS
from ..session import ship_package
from . import logistic
from .text import add_tfidf, build_vocabulary, collect_vocabulary, tfidf_pipeline
from .tokens import Weigher

LABEL = "negative"


def balanced_class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, row_count, weight) with weight = n / (k * row_count); one row per label present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    totals = counts.agg(F.sum("row_count").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(totals)).select(
        label, F.col("row_count").cast("bigint"),
        (F.col("_n") / (F.col("_k") * F.col("row_count"))).alias("weight"))


class NoVocabularyError(ValueError):
    """Raised when no term occurs in enough training reviews."""


@dataclass
class SentimentModel:
    """A fitted text classifier: TF-IDF stages and logistic regression in one pipeline."""

    pipeline: PipelineModel
    terms: list[str]

    def save(self, path: str) -> None:
        self.pipeline.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str) -> "SentimentModel":
        pipeline = PipelineModel.load(path)
        vectorizer = [s for s in pipeline.stages if s.__class__.__name__ == "CountVectorizerModel"][0]
        return cls(pipeline, list(vectorizer.vocabulary))

    @property
    def logistic(self):
        return self.pipeline.stages[-1]


def fit_sentiment_model(train: DataFrame, min_df: int = 5, max_terms: int = 15000, c: float = 1.0,
                        max_iter: int = 1000, tol: float = 1e-6, label: str = LABEL) -> SentimentModel:
    """Fit vocabulary, TF-IDF and the weighted logistic regression on ``train``.

    ``tol`` is how near to its minimum the objective must come, relative to itself;
    lower it when the coefficients themselves are the product. ``max_iter`` bounds the
    passes over the reviews.
    """
    docs = train.select("review_text", label)
    vocab = build_vocabulary(docs, "review_text", min_df, max_terms)
    terms, idf = collect_vocabulary(vocab)
    if not terms:
        raise NoVocabularyError("the training reviews have no term in enough documents to build a vocabulary")
    tfidf = tfidf_pipeline(terms, idf, "review_text", "features", bigrams=True)
    weights = {r[label]: r["weight"] for r in balanced_class_weights(docs, label).collect()}
    if len(weights) == 1:
        # Without an example of the other class, nothing but the intercept has a meaning.
        fitted = np.append(np.zeros(len(terms)), np.inf if 1 in weights else -np.inf)
    else:
        gain = F.when(F.col(label) == 1, weights[1]).otherwise(-weights[0])
        rows = add_tfidf(docs, terms, idf, bigrams=True).select("idx", "val", gain.alias("gain"))
        fitted, _ = logistic.minimise(rows, len(terms), 1.0 / c, max_iter, tol)
    model = (logistic.as_model(fitted).setFeaturesCol("features").setProbabilityCol("_tok_probability")
             .setRawPredictionCol("_tok_raw").setPredictionCol("_tok_prediction"))
    return SentimentModel(PipelineModel(stages=list(tfidf.stages) + [model]), terms)


def score_reviews(model: SentimentModel, reviews: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``negative_probability`` and ``pred_negative`` (probability >= threshold) to every review.

    The probability is that of the model's pipeline, computed for whole batches of texts.
    """
    ship_package(reviews.sparkSession)
    idf = next(s for s in model.pipeline.stages if isinstance(s, ElementwiseProduct)).getScalingVec().toArray()
    weigh = Weigher(model.terms, idf, bigrams=True)
    slopes, intercept = model.logistic.coefficients.toArray(), model.logistic.intercept

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        row, place, weight = weigh(texts)
        margin = np.bincount(row, weight * slopes[place], len(texts)) + intercept
        return pa.array(np.exp(-np.logaddexp(0, -margin)))

    return reviews.withColumn("negative_probability", probability("review_text")).withColumn(
        "pred_negative", flag_probability("negative_probability", threshold))


def coefficients(model: SentimentModel) -> DataFrame:
    """(term, coefficient) per vocabulary term, plus a NULL-term row with the intercept."""
    session = SparkSession.getActiveSession()
    lr = model.logistic
    values = lr.coefficients.toArray().tolist()
    rows = list(zip(model.terms, values)) + [(None, float(lr.intercept))]
    return session.createDataFrame(rows, "term string, coefficient double")


def scored_columns() -> list[str]:
    return CLEAN_REVIEW_COLUMNS + ["negative_probability", "pred_negative"]
