"""Model jobs: text features, splits, the three models, scoring and the full run.

Every job has the signature ``job(spark, folder) -> DataFrame``. Fitting is a
barrier that runs Spark jobs and brings only model-sized data to the driver
(vocabularies capped by ``max_terms``, coefficient vectors, tree ensembles, the
topic matrix).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, evaluation, evidence, explanations, rating, sampling, scoring, sentiment, text, topics, trends
from ..operators import features as feature_ops
from ..functions.text import clean_text, words
from ..schema import (FEATURE_COLUMNS, REPORT_COLUMNS, SCORED_PRODUCT_COLUMNS, SCORED_REVIEW_COLUMNS,
                      TOPIC_REVIEW_COLUMNS)
from ..session import checkpoint, new_output_dir
from ..sources.exports import path_exists, read_review_shards
from ..sources.sinks import metrics_document, write_json_record, write_parquet
from .delivery import Delivery
from .jobs import publish_prepared, publish_report, read_published_report, run_metrics_record

SEED = 42
REVIEW_KEY = ["product_id", "review_text"]


# -- text features and class weights ----------------------------------------

def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced weight per label of the clean reviews."""
    return sentiment.balanced_class_weights(Delivery(spark, folder, share=False).reviews)


def _review_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Id and text of every clean review; the other columns are neither shuffled nor stored."""
    return checkpoint(Delivery(spark, folder, share=False).reviews.select(*REVIEW_KEY))


def sentiment_vocabulary(spark: SparkSession, folder: str, min_df: int = 5, max_terms: int = 15000) -> DataFrame:
    """Classifier vocabulary over all clean reviews: unigrams and bigrams with idf."""
    docs = _review_texts(spark, folder)
    return text.build_vocabulary(docs, "review_text", min_df, max_terms)


def review_tfidf(spark: SparkSession, folder: str, min_df: int = 5, max_terms: int = 15000) -> DataFrame:
    """Unit-length TF-IDF weights of every clean review over the classifier vocabulary."""
    docs = _review_texts(spark, folder)
    vocab = text.build_vocabulary(docs, "review_text", min_df, max_terms)
    return text.tfidf_long(docs, REVIEW_KEY, vocab)


def topic_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words of the delivery's stop-word list, in the form that cleaned reviews have."""
    entries = spark.read.parquet(f"{folder}/stop_words.parquet").select(clean_text("entry").alias("entry"))
    return entries.select(F.explode(words(F.col("entry"), 2)).alias("word")).distinct()


def delivery_stop_words(spark: SparkSession, folder: str) -> frozenset[str] | None:
    """The delivery's stop words (a few hundred), or None if it brings no list."""
    if not path_exists(spark, f"{folder}/stop_words.parquet"):
        return None
    return frozenset(r.word for r in topic_stop_words(spark, folder).collect())


def topic_vocabulary(spark: SparkSession, folder: str, stop_words=None, min_df: int = 5,
                     max_terms: int = 10000) -> DataFrame:
    """Topic vocabulary over all negative reviews: single words minus stop words, with idf.

    Without ``stop_words``, the delivery's own list is used (a few hundred words).
    """
    stop = stop_words if stop_words is not None else delivery_stop_words(spark, folder)
    docs = Delivery(spark, folder).reviews.where(F.col("negative") == 1).select(*REVIEW_KEY)
    return text.build_vocabulary(docs, "review_text", min_df, max_terms, bigrams=False, stop_words=stop)


# -- splits and samples -------------------------------------------------------

def rating_split(features: DataFrame) -> DataFrame:
    return sampling.holdout_split(features, ["product_id"], 0.2, SEED)


def sentiment_split(reviews: DataFrame) -> DataFrame:
    return sampling.stratified_split(reviews, REVIEW_KEY, "negative", 0.2, SEED)


def rating_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 20% hold-out of products."""
    return rating_split(Delivery(spark, folder, share=False).features).select("product_id", "in_holdout")


def sentiment_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded, class-stratified 20% hold-out of clean reviews."""
    return sentiment_split(Delivery(spark, folder).reviews).select(*REVIEW_KEY, "negative", "in_holdout")


def topic_training_sample(spark: SparkSession, folder: str, cap: int | None = 50000) -> DataFrame:
    """Seeded sample of at most ``cap`` negative reviews."""
    negatives = Delivery(spark, folder).reviews.where(F.col("negative") == 1).select(*REVIEW_KEY)
    return sampling.capped_sample(negatives, REVIEW_KEY, cap, SEED)


# -- rating features ----------------------------------------------------------

def rating_feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Median, mean and population deviation of the ten numeric rating features."""
    return rating.numeric_statistics(Delivery(spark, folder, share=False).features)


def category_feature_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Mode, its count and the distinct-value count of the four categorical rating features."""
    return rating.category_modes(Delivery(spark, folder, share=False).features)


def rating_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised numeric and one-hot categorical feature vector of every product."""
    return rating.feature_vectors(Delivery(spark, folder, share=False).features)


# -- sentiment model ----------------------------------------------------------

def sentiment_logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the weighted, L2-penalised logistic regression fitted on all clean reviews."""
    model = sentiment.fit_sentiment_model(Delivery(spark, folder).reviews, tol=1e-12)
    return sentiment.coefficients(model)


def fit_sentiment(reviews: DataFrame):
    """Split and fit on the training part: (model, split reviews)."""
    split = checkpoint(sentiment_split(reviews.select(*REVIEW_KEY, "negative")))
    return sentiment.fit_sentiment_model(split.where(~F.col("in_holdout"))), split


def fit_and_evaluate_sentiment(reviews: DataFrame):
    """Split, fit on the training part, evaluate on the hold-out: (model, metrics row, report)."""
    model, split = fit_sentiment(reviews)
    predicted = sentiment.score_reviews(model, split.where("in_holdout")).select(
        F.col("negative").alias("label"), F.col("pred_negative").alias("prediction"))
    predicted = checkpoint(predicted)
    counts = split.agg(F.count_if(~F.col("in_holdout")).alias("n_train"), F.count_if("in_holdout").alias("n_test"))
    metrics = counts.crossJoin(evaluation.binary_metrics(predicted)).select(
        "n_train", "n_test", "precision_negative", "recall_negative", "f1_negative")
    return model, metrics, evaluation.classification_report(predicted)


def train_sentiment_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit the classifier on a stratified 80%, save it, and report hold-out metrics."""
    model, metrics, report = fit_and_evaluate_sentiment(Delivery(spark, folder).reviews)
    out = out or new_output_dir(spark, "sentiment_model")
    model.save(f"{out}/model")
    write_parquet(report, f"{out}/classification_report.parquet")
    return metrics


def score_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean review with the fitted classifier's probability and flag."""
    reviews = Delivery(spark, folder).reviews
    model, _ = fit_sentiment(reviews)
    return sentiment.score_reviews(model, reviews).select(*SCORED_REVIEW_COLUMNS)


def model_negative_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Features with the negative rate replaced by the mean model probability per product."""
    d = Delivery(spark, folder)
    model, _ = fit_sentiment(d.reviews)
    return feature_ops.model_negative_rate(d.features, sentiment.score_reviews(model, d.reviews))


def backtest_sentiment(reviews: DataFrame) -> DataFrame:
    """Metrics of each year's reviews under a classifier fitted on all earlier ones.

    Years whose earlier reviews lack one of the classes are left out. There is one fit per
    calendar year. Where no term is frequent enough, only the intercept is fitted; the balanced
    classes put it at a probability of one half, which flags every review.
    """
    dated = checkpoint(reviews.where("submission_time IS NOT NULL")
                       .select(*REVIEW_KEY, "negative", F.year("submission_time").alias("year")))
    years = sorted(dated.groupBy("year").agg(F.count("*").alias("n"), F.sum("negative").alias("bad")).collect())
    spark, rows, n_train, bad = reviews.sparkSession, [], 0, 0
    for year, n, bad_now in years:
        if 0 < bad < n_train:
            test = dated.where(F.col("year") == year)
            try:
                model = sentiment.fit_sentiment_model(dated.where(F.col("year") < year))
                test = sentiment.score_reviews(model, test)
            except sentiment.NoVocabularyError:
                test = test.withColumn("pred_negative", F.lit(1))
            m = evaluation.binary_metrics(test, "negative", "pred_negative").first()
            rows.append((year, n_train, n, bad_now / n, m.precision_negative, m.recall_negative, m.f1_negative))
        n_train, bad = n_train + n, bad + bad_now
    return spark.createDataFrame(rows, "test_year int, n_train bigint, n_test bigint, negative_share double, "
                                       "precision_negative double, recall_negative double, f1_negative double")


def sentiment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the classifier ages: trained on the past only, measured on each following year."""
    return backtest_sentiment(Delivery(spark, folder, share=False).reviews)


# -- rating model -------------------------------------------------------------

def fit_and_evaluate_rating(features: DataFrame, kind: str = "gbt", trees: int | None = None,
                            depth: int | None = None):
    """Split products, fit on 80%, evaluate on the hold-out: (model, metrics row)."""
    split = checkpoint(rating_split(features))
    train = split.where(~F.col("in_holdout")).drop("in_holdout")
    test = split.where(F.col("in_holdout")).drop("in_holdout")
    model = rating.fit_rating_model(train, kind, SEED, trees, depth)
    predicted = rating.predict_ratings(model, test).select(
        F.col("rating").alias("label"), F.col("predicted_rating").alias("prediction"))
    counts = split.agg(F.count_if(~F.col("in_holdout")).alias("n_train"), F.count_if("in_holdout").alias("n_test"))
    metrics = (counts.crossJoin(evaluation.regression_metrics(predicted))
               .select(F.lit(model.model_type).alias("model_type"), "n_train", "n_test", "mae", "rmse", "r2"))
    return model, metrics


def _model_rate_features(d: Delivery) -> DataFrame:
    model, _ = fit_sentiment(d.reviews)
    return checkpoint(feature_ops.model_negative_rate(d.features, sentiment.score_reviews(model, d.reviews)))


def train_rating_model(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit boosted trees on 80% of products (model negative rates), save, report hold-out error."""
    model, metrics = fit_and_evaluate_rating(_model_rate_features(Delivery(spark, folder)), "gbt")
    model.save(f"{out or new_output_dir(spark, 'rating_model')}/model")
    return metrics


def train_rating_forest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fit the random-forest fallback on 80% of products, save, report hold-out error."""
    model, metrics = fit_and_evaluate_rating(_model_rate_features(Delivery(spark, folder)), "forest")
    model.save(f"{out or new_output_dir(spark, 'rating_forest')}/model")
    return metrics


def score_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's expected rating and rating gap from the boosted model."""
    feats = _model_rate_features(Delivery(spark, folder))
    model, _ = fit_and_evaluate_rating(feats, "gbt")
    return rating.predict_ratings(model, feats).select(*SCORED_PRODUCT_COLUMNS)


def rating_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """How much each feature raises or lowers every product's expected rating."""
    feats = _model_rate_features(Delivery(spark, folder))
    model, _ = fit_and_evaluate_rating(feats, "gbt")
    return explanations.explain_ratings(model, rating_split(feats).where(~F.col("in_holdout")), feats)


# -- topic model --------------------------------------------------------------

def fit_topics(reviews: DataFrame, cap: int | None = 50000, stop_words=None) -> topics.TopicModel:
    """Sample negative reviews and fit the five-topic model; fails without negatives."""
    negatives = reviews.where(F.col("negative") == 1).select(*REVIEW_KEY)
    if negatives.limit(1).count() == 0:
        raise ValueError("complaint topics need at least one negative review")
    sample = sampling.capped_sample(negatives, REVIEW_KEY, cap, SEED)
    return topics.fit_topic_model(checkpoint(sample), k=5, seed=SEED, stop_words=stop_words)


def train_topic_model(spark: SparkSession, folder: str, out: str | None = None, cap: int | None = 50000,
                      stop_words=None) -> DataFrame:
    """Five complaint topics, each named by its four heaviest terms; the model is saved.

    ``cap`` bounds the training sample (None: all negative reviews); ``stop_words``
    replaces the delivery's own list, and that one the English list of Spark.
    """
    if stop_words is None:
        stop_words = delivery_stop_words(spark, folder)
    model = fit_topics(Delivery(spark, folder).reviews, cap, stop_words)
    model.save(spark, f"{out or new_output_dir(spark, 'topic_model')}/model")
    return topics.topic_table(model, spark)


def topic_nmf_factorization(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted topic-term matrix in long form: (topic_id, term, weight) for non-zero weights."""
    model = fit_topics(Delivery(spark, folder).reviews, stop_words=delivery_stop_words(spark, folder))
    rows = [(int(j), model.terms[t], float(model.components[j, t]))
            for j in range(model.components.shape[0]) for t in np.nonzero(model.components[j])[0]]
    return spark.createDataFrame(rows, "topic_id int, term string, weight double")


def topic_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Non-negative topic weights of every negative review with the fitted topics held fixed."""
    reviews = Delivery(spark, folder).reviews
    model = fit_topics(reviews, stop_words=delivery_stop_words(spark, folder))
    return topics.topic_weights(model, reviews.where(F.col("negative") == 1))


def assign_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Scored reviews with the dominant complaint topic of each negative review."""
    reviews = Delivery(spark, folder).reviews
    model, _ = fit_sentiment(reviews)
    scored = sentiment.score_reviews(model, reviews).select(*SCORED_REVIEW_COLUMNS)
    return topics.assign_topics(fit_topics(reviews, stop_words=delivery_stop_words(spark, folder)), scored).select(*TOPIC_REVIEW_COLUMNS)


def top_complaint_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's most frequent learned complaint topic."""
    reviews = Delivery(spark, folder).reviews
    labelled = topics.assign_topics(fit_topics(reviews, stop_words=delivery_stop_words(spark, folder)), reviews)
    return scoring.top_topic_per_product(scoring.topic_counts(labelled))


def complaint_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The three most helpful reviews on each product's top complaint, in the customers' own words."""
    d = Delivery(spark, folder)
    raw = read_review_shards(spark, d.layout.review_shards, extra=("total_pos_feedback_count",))
    reviews = checkpoint(cleaning.label_reviews(cleaning.deduplicated_reviews(raw), keep=("row_order",)))
    labelled = checkpoint(topics.assign_topics(fit_topics(reviews, stop_words=delivery_stop_words(spark, folder)), reviews)
                          .select("product_id", "row_order", "negative", "complaint_topic_name"))
    top = scoring.top_topic_per_product(scoring.topic_counts(labelled))
    return evidence.complaint_evidence(labelled, top, d.products, raw)


def complaint_theme_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Negative reviews of each product category and month, counted by learned complaint topic."""
    d = Delivery(spark, folder)
    model = fit_topics(d.reviews, stop_words=delivery_stop_words(spark, folder))
    labelled = topics.assign_topics(model, d.reviews.where("negative = 1 AND submission_time IS NOT NULL"))
    return trends.complaint_theme_trends(labelled, d.products, model.names)


# -- reload and the full run ---------------------------------------------------

def scored_by_both(first: sentiment.SentimentModel, second: sentiment.SentimentModel, reviews: DataFrame) -> DataFrame:
    """The reviews' keys with the probabilities ``a`` and ``b`` of two models; no texts are shuffled to match them."""
    scored = sentiment.score_reviews(first, reviews.select(*REVIEW_KEY)).withColumnRenamed("negative_probability", "a")
    return sentiment.score_reviews(second, scored).select(*REVIEW_KEY, "a", F.col("negative_probability").alias("b"))


def sentiment_model_reload(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save both supervised models, reload them and score again.

    Returns one row per scored item with the score before and after the
    reload ('review' rows carry a probability, 'product' rows a predicted
    rating) and whether they are identical.
    """
    d = Delivery(spark, folder)
    out = out or new_output_dir(spark, "model_reload")
    s_model, _ = fit_sentiment(d.reviews)
    s_model.save(f"{out}/sentiment")
    s_back = sentiment.SentimentModel.load(f"{out}/sentiment")
    feats = checkpoint(feature_ops.model_negative_rate(d.features, sentiment.score_reviews(s_model, d.reviews)))
    r_model, _ = fit_and_evaluate_rating(feats, "gbt")
    r_model.save(f"{out}/rating")
    r_back = rating.RatingModel.load(f"{out}/rating")
    p_before = rating.predict_ratings(r_model, feats).withColumnRenamed("predicted_rating", "a")
    p_after = rating.predict_ratings(r_back, p_before).withColumnRenamed("predicted_rating", "b")
    reviews_cmp = scored_by_both(s_model, s_back, d.reviews).select(
        F.lit("review").alias("kind"), F.concat_ws("|", *REVIEW_KEY).alias("item"), "a", "b")
    products_cmp = p_after.select(
        F.lit("product").alias("kind"), F.col("product_id").alias("item"), "a", "b")
    both = reviews_cmp.unionByName(products_cmp)
    return both.select("kind", "item", F.col("a").alias("score_before"), F.col("b").alias("score_after"),
                       (F.col("a") == F.col("b")).alias("identical"))


def product_intelligence(spark: SparkSession, folder: str) -> DataFrame:
    """The model-based product-health report (unranked rows; see ``full_run`` for publishing)."""
    d = Delivery(spark, folder)
    feats = _model_rate_features(d)
    r_model, _ = fit_and_evaluate_rating(feats, "gbt")
    scored_products = rating.predict_ratings(r_model, feats).select(*SCORED_PRODUCT_COLUMNS)
    labelled = topics.assign_topics(fit_topics(d.reviews, stop_words=delivery_stop_words(spark, folder)), d.reviews)
    top = scoring.top_topic_per_product(scoring.topic_counts(labelled))
    return scoring.product_intelligence(scored_products, top)


def _done(spark, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def full_run(spark: SparkSession, folder: str, out: str | None = None, rating_kind: str = "gbt") -> DataFrame:
    """The whole product-health job, from raw exports to the published report.

    Writes under ``out``: prepared tables, both supervised models, scored
    reviews (without topic columns), the topic model, the ranked report CSV and
    the metrics JSON. Each stage's output is committed before the next starts;
    a rerun with the same ``out`` skips committed stages and reads their
    outputs, so a stopped run resumes where it stopped.
    """
    d = Delivery(spark, folder, share=False)
    d.raw_products, d.raw_reviews  # validate the exports first
    out = out or new_output_dir(spark, "full_run")
    prepared = {"products": f"{out}/clean_products.csv", "reviews": f"{out}/clean_reviews.parquet",
                "features": f"{out}/product_features.parquet"}
    if not all(_done(spark, p) for p in prepared.values()):
        publish_prepared(d, out)
    reviews = spark.read.parquet(prepared["reviews"])
    feats = spark.read.parquet(prepared["features"]).select(*FEATURE_COLUMNS)

    s_path, s_metrics_path = f"{out}/models/sentiment", f"{out}/metrics/sentiment.parquet"
    if not (path_exists(spark, f"{s_path}/metadata") and _done(spark, s_metrics_path)):
        s_model, s_metrics, s_report = fit_and_evaluate_sentiment(reviews)
        s_model.save(s_path)
        write_parquet(s_report, f"{out}/metrics/classification_report.parquet")
        write_parquet(s_metrics, s_metrics_path)
    s_model = sentiment.SentimentModel.load(s_path)

    scored_path = f"{out}/scored_reviews.parquet"
    if not _done(spark, scored_path):
        write_parquet(sentiment.score_reviews(s_model, reviews).select(*SCORED_REVIEW_COLUMNS), scored_path)
    scored_reviews = spark.read.parquet(scored_path)

    rated_path = f"{out}/model_rate_features.parquet"
    if not _done(spark, rated_path):
        write_parquet(feature_ops.model_negative_rate(feats, scored_reviews), rated_path)
    rated = spark.read.parquet(rated_path)

    r_path, r_metrics_path = f"{out}/models/rating", f"{out}/metrics/rating.parquet"
    if not (path_exists(spark, f"{r_path}/metadata") and _done(spark, r_metrics_path)):
        r_model, r_metrics = fit_and_evaluate_rating(rated, rating_kind)
        r_model.save(r_path)
        write_parquet(r_metrics, r_metrics_path)
    r_model = rating.RatingModel.load(r_path)

    t_path = f"{out}/models/topics"
    if not _done(spark, f"{t_path}/stop_words"):
        fit_topics(reviews, stop_words=delivery_stop_words(spark, folder)).save(spark, t_path)
    t_model = topics.TopicModel.load(spark, t_path)

    top_path = f"{out}/top_topics.parquet"
    if not _done(spark, top_path):
        labelled = topics.assign_topics(t_model, scored_reviews)
        write_parquet(scoring.top_topic_per_product(scoring.topic_counts(labelled)), top_path)
    top = spark.read.parquet(top_path)

    report_path = f"{out}/product_intel.csv"
    if not _done(spark, report_path):
        scored_products = rating.predict_ratings(r_model, rated).select(*SCORED_PRODUCT_COLUMNS)
        publish_report(scoring.product_intelligence(scored_products, top), report_path)

    metrics_path = f"{out}/metrics.json"
    if not _done(spark, metrics_path):
        counts = feature_ops.run_counts(spark.read.option("header", True).option("multiLine", True)
                                        .option("escape", '"').csv(prepared["products"]), reviews)
        record = run_metrics_record(spark.read.parquet(s_metrics_path), spark.read.parquet(r_metrics_path),
                                    topics.topic_table(t_model, spark), counts,
                                    spark.read.parquet(r_metrics_path).first()["model_type"])
        write_json_record(metrics_document(record), metrics_path)
    return read_published_report(spark, report_path).select(*REPORT_COLUMNS)
