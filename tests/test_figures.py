"""Values of figures that no reference statement covers."""

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import features
from shelfscope.plans import jobs
from shelfscope.schema import FEATURE_COLUMNS, RATING_NUMERIC_FEATURES


def test_model_rate_replaces_the_rule_where_there_are_reviews(spark):
    products = spark.createDataFrame([("with", 0.5), ("without", 0.25), ("unrated", None)], "product_id string, negative_rate double")
    table = products.select(*[F.col(c) if c in products.columns else F.lit(None).cast("double").alias(c) for c in FEATURE_COLUMNS])
    reviews = spark.createDataFrame([("with", 0.2), ("with", 0.6), ("with", 1.0), ("not in the catalogue", 0.9), (None, 0.1)],
                                    "product_id string, negative_probability double")
    got = {r.product_id: (r.negative_rate, r.positive_rate) for r in features.model_negative_rate(table, reviews).collect()}
    assert got["with"] == (pytest.approx(0.6), pytest.approx(0.4))
    assert got["without"] == (0.25, 0.75) and got["unrated"] == (None, None) and len(got) == 3


def test_approximate_medians_are_near_the_exact_ones(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    values = {c: [] for c in RATING_NUMERIC_FEATURES}
    for row in jobs.product_features(spark, folder).select(*RATING_NUMERIC_FEATURES).collect():
        for c, value in row.asDict().items():
            values[c] += [value] if value is not None else []
    got = {r.feature: r.median for r in jobs.approx_feature_medians(spark, folder).collect()}
    assert set(got) == set(values)
    for c, own in values.items():
        own.sort()
        # with fewer values than the accuracy allows for, the lower middle value itself
        assert got[c] == own[(len(own) - 1) // 2]
    rating = jobs.approx_median_rating(spark, folder).first().median_rating
    assert 1 <= rating <= 5
