import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.operators import  sentiment, text
from shelfscope.plans import models

# Made-up review texts for the tests: five complaint themes and some praise.
THEMES = [
    ["pump", "broken", "leaking", "bottle", "cap"],
    ["acne", "breakout", "pimples", "bumps", "pores"],
    ["dry", "flaky", "patches", "tight", "peeling"],
    ["perfume", "smell", "headache", "scent", "strong"],
    ["greasy", "sticky", "oily", "residue", "shine"],
]
PRAISE = ["lovely", "soft", "glow", "gentle", "soothing", "value"]


def _texts(n, rng):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            words = list(rng.choice(PRAISE, 6))
            rows.append((f"P{i % 11}", " ".join(words), 0))
        else:
            theme = THEMES[i % 5]
            words = list(rng.choice(theme, 6)) + list(rng.choice(PRAISE, 1))
            rows.append((f"P{i % 11}", " ".join(words) + f" day {i}", 1))
    return rows


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(3)
    return spark.createDataFrame(_texts(300, rng), "product_id string, review_text string, negative int").dropDuplicates(
        ["product_id", "review_text"])


def test_logistic_gradient_vanishes(spark, corpus):
    model = sentiment.fit_sentiment_model(corpus, min_df=2, tol=1e-12)
    feats = model.pipeline.stages[:-1]
    from pyspark.ml import PipelineModel
    x_rows = PipelineModel(stages=feats).transform(corpus).select("features", "negative").collect()
    x = np.array([r["features"].toArray() for r in x_rows])
    y = np.array([1.0 if r["negative"] == 1 else -1.0 for r in x_rows])
    n, pos = len(y), float(np.sum(y > 0))
    w = np.where(y > 0, n / (2 * pos), n / (2 * (n - pos)))
    b = model.logistic.coefficients.toArray()
    c = model.logistic.intercept
    margin = y * (x @ b + c)
    s = -w * y / (1 + np.exp(margin))
    grad_b = x.T @ s + b
    grad_c = float(np.sum(s))
    assert np.max(np.abs(grad_b)) < 1e-3 and abs(grad_c) < 1e-3


def test_scores_and_reload(spark, corpus, tmp_path):
    model = sentiment.fit_sentiment_model(corpus, min_df=2)
    scored = sentiment.score_reviews(model, corpus)
    rows = scored.collect()
    assert all(0.0 <= r["negative_probability"] <= 1.0 for r in rows)
    assert all(r["pred_negative"] == int(r["negative_probability"] >= 0.5) for r in rows)
    model.save(str(tmp_path / "m"))
    again = sentiment.SentimentModel.load(str(tmp_path / "m"))
    back = {(r["product_id"], r["review_text"]): r["negative_probability"]
            for r in sentiment.score_reviews(again, corpus).collect()}
    assert all(back[(r["product_id"], r["review_text"])] == r["negative_probability"] for r in rows)


def test_zero_document_gets_topic_zero(spark):
    weights = spark.createDataFrame([([0.0, 0.0, 0.0],), ([0.1, 0.4, 0.4],)], "w array<double>")
    got = [r[0] for r in weights.select(F.array_position("w", F.array_max("w")) - 1).collect()]
    assert got == [0, 1]


def test_two_classifiers_score_the_same_rows_without_a_shuffle(spark, tiny, scratch_dir):
    from shelfscope.plans.delivery import Delivery
    reviews = Delivery(spark, tiny).reviews
    model, _ = models.fit_sentiment(reviews)
    model.save(f"{scratch_dir}/model")
    both = models.scored_by_both(model, sentiment.SentimentModel.load(f"{scratch_dir}/model"), reviews)
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert both.count() == both.where("a = b").count() == reviews.count() > 0
