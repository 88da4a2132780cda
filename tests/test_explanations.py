from itertools import combinations

import pytest
from pyspark.sql import functions as F
from shelfscope.operators.evidence import complaint_evidence
from shelfscope.plans.models import backtest_sentiment


def _goes_left(split, x):
    value, bounds = x[split["featureIndex"]], split["leftCategoriesOrThreshold"]
    return value <= bounds[0] if split["numCategories"] < 0 else value in bounds


def _rows_at(nodes, node, rows):
    """The rows that reach each node."""
    found = {node["id"]: rows}
    if node["leftChild"] >= 0:
        for child, side in (("leftChild", True), ("rightChild", False)):
            found |= _rows_at(nodes, nodes[node[child]], [x for x in rows if _goes_left(node["split"], x) == side])
    return found


def _predict(nodes, node, counts, owners, x, known):
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
    if owners[node["split"]["featureIndex"]] in known:
        return _predict(nodes, left if _goes_left(node["split"], x) else right, counts, owners, x, known)
    return sum(len(counts[c["id"]]) / len(counts[node["id"]]) * _predict(nodes, c, counts, owners, x, known)
               for c in (left, right))


def test_evidence_takes_the_most_helpful_reviews(spark):
    # Made-up reviews for the test.
    raw = spark.createDataFrame([(i, votes, None if i == 2 else f"Title {i}", f"Text {i}\n\U0001F600") for i, votes in
                                 enumerate(["3", None, "12", "3", "x", "99", "99", "1"])],
                                "row_order long, total_pos_feedback_count string, review_title string, review_text string")
    labelled = spark.createDataFrame(
        [("P1", i, 1, "leaks") for i in range(5)] + [("P1", 5, 1, "smell"), ("P1", 6, 0, "leaks"), ("P2", 7, 1, "smell")],
        "product_id string, row_order long, negative int, complaint_topic_name string")
    top = spark.createDataFrame([("P1", "leaks"), ("P2", "smell")], "product_id string, top_complaint_topic string")
    products = spark.createDataFrame([("P1",), ("P3",)], "product_id string")
    got = complaint_evidence(labelled, top, products, raw).orderBy("product_id", "position").collect()
    assert [tuple(r) for r in got] == [
        ("P1", 1, "leaks", 2, 12.0, None, "Text 2\n\U0001F600"),
        ("P1", 2, "leaks", 0, 3.0, "Title 0", "Text 0\n\U0001F600"),
        ("P1", 3, "leaks", 3, 3.0, "Title 3", "Text 3\n\U0001F600")]


def test_backtest_trains_on_the_past_only(spark):
    # Made-up reviews for the test.
    def texts(year, bad, n):
        return [(f"P{i}", f"{bad if i % 2 else 'lovely'} cream number {year}x{i}", i % 2, f"{year}-03-01") for i in range(n)]
    rows = [("P0", "only praise here", 0, "2017-01-01"), ("P0", "a rare complaint", 1, "2018-01-01")]
    rows += texts(2019, "awful", 40) + texts(2020, "awful", 20) + texts(2021, "dreadful", 20) + [("P9", "undated words", 1, None)]
    reviews = spark.createDataFrame(rows, "product_id string, review_text string, negative int, day string").withColumn(
        "submission_time", F.col("day").cast("timestamp_ntz"))
    got = {r.test_year: r for r in backtest_sentiment(reviews).collect()}
    assert [(y, r.n_train, r.n_test) for y, r in sorted(got.items())] == [(2019, 2, 40), (2020, 42, 20), (2021, 62, 20)]
    assert (got[2019].precision_negative, got[2019].recall_negative) == (0.5, 1.0)  # no vocabulary yet
    assert got[2020].f1_negative == 1.0 and got[2021].negative_share == 0.5
    earlier = backtest_sentiment(reviews.where("day < '2021-01-01'")).collect()
    assert [r.test_year for r in earlier] == [2019, 2020] and earlier[1].n_train == 42
    assert backtest_sentiment(reviews.where("negative = 0")).collect() == []
