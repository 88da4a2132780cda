import math

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import cleaning, features, scoring
from shelfscope.plans import jobs
from shelfscope.sources import MissingColumnsError, read_catalogue, read_review_shards

from conftest import review_row, write_delivery

PRODUCTS = [
    (0, "P1", "n1", "A", "100", "4.5", "9", "20", "Skin", "s", "t"),
    (1, "P1", "n1b", "A", "1", "1.0", "1", "30", "Skin", "s", "t"),
    (2, "P2", "n2", "A", None, "3.0", None, "500", "Skin", "s", "t"),
    (3, "P3", "n3", None, "50", "unrated", "4", "1", None, "s", "t"),
    (4, "P4", "n4", "B", "5", "1.0", "1", "0.99", "Hair", "s", "t"),
    (5, "P4", "n4b", "B", "5", "1.0", "1", "10", "Hair", "s", "t"),
    (6, "P5", "n5", "B", "5", "1.0", "1", "500.01", "Hair", "s", "t"),
    (7, "P6", "n6", "B", "5", "1.0", "1", "ask", "Hair", "s", "t"),
]

REVIEWS = {
    1: [review_row(0, "P1", "5", "1", "Love it, SO smooth!"),
        review_row(1, "P1", "1", "0", "love it so smooth"),
        review_row(2, "P1", "4", "0", "Nice but <b>too</b> greasy")],
    2: [review_row(3, "P1", "3", None, "It's fine, I guess"),
        review_row(4, "P2", "2", "1", "Broke me out www.x.com/a"),
        review_row(5, "P2", "5", "1", "just right")],
    3: [review_row(6, "P2", "5", "1", "just lovely"),
        review_row(7, "P2", "five", "1", "rating is not numeric")],
    4: [review_row(8, None, "5", "1", "no product id here"),
        review_row(9, "P2", "5", "1", None)],
    5: [review_row(10, "P4", "1", "0", "orphan review stays")],
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_delivery(spark, folder, PRODUCTS, REVIEWS)
    return folder


def test_clean_products_golden(spark, golden):
    rows = {r["product_id"]: r for r in jobs.clean_products(spark, golden).collect()}
    assert set(rows) == {"P1", "P2", "P3"}
    assert rows["P1"]["loves_count"] == 100.0 and rows["P1"]["rating"] == 4.5
    assert rows["P2"]["loves_count"] == 0.0 and rows["P2"]["review_count"] == 0.0
    assert rows["P3"]["brand_name"] == "Unknown" and rows["P3"]["primary_category"] == "Unknown"
    assert rows["P3"]["rating"] == pytest.approx(3.75)


def test_product_rejections_law(spark, golden):
    rej = {r["row_order"]: r["reason"] for r in jobs.product_rejections(spark, golden).collect()}
    assert rej == {1: "duplicate", 4: "price", 5: "duplicate", 6: "price", 7: "price"}
    assert len(rej) + jobs.clean_products(spark, golden).count() == len(PRODUCTS)


def test_clean_reviews_golden(spark, golden):
    rows = {r["review_text"]: r for r in jobs.clean_reviews(spark, golden).collect()}
    expected = {"love it so smooth": (0, 4), "nice but too greasy": (1, 4), "it s fine i guess": (0, 5),
                "broke me out": (1, 3), "just lovely": (0, 2), "orphan review stays": (1, 3)}
    assert set(rows) == set(expected)
    for text, (neg, length) in expected.items():
        assert (rows[text]["negative"], rows[text]["review_length"]) == (neg, length)
    assert rows["love it so smooth"]["rating"] == 5.0
    assert rows["it s fine i guess"]["is_recommended"] is None


def test_review_rejections_first_reason(spark, golden):
    rej = {r["row_order"]: r["reason"] for r in jobs.review_rejections(spark, golden).collect()}
    assert rej == {1: "duplicate", 5: "short_text", 7: "missing_rating", 8: "missing_product_id",
                   9: "missing_text"}
    raw = sum(len(v) for v in REVIEWS.values())
    assert len(rej) + jobs.clean_reviews(spark, golden).count() == raw


def test_features_and_standin_score_golden(spark, golden):
    f = {r["product_id"]: r for r in jobs.product_features(spark, golden).collect()}
    assert (f["P1"]["review_volume"], f["P2"]["review_volume"], f["P3"]["review_volume"]) == (3, 2, 0)
    assert f["P1"]["negative_rate"] == pytest.approx(1 / 3)
    assert f["P3"]["avg_review_rating"] == pytest.approx(3.75) and f["P3"]["positive_rate"] == 1.0
    assert f["P1"]["avg_review_length"] == pytest.approx(13 / 3)
    assert f["P2"]["log_price"] == pytest.approx(math.log(501))
    assert f["P1"]["popularity_score"] == pytest.approx(10.0) and f["P2"]["popularity_score"] == 0.0
    assert (f["P1"]["brand_total_reviews"], f["P3"]["brand_total_reviews"]) == (5, 0)
    assert f["P1"]["category_avg_rating"] == pytest.approx(3.75)
    q = {r["product_id"]: r["quality_score"] for r in features_report(spark, golden)}
    assert q["P1"] == pytest.approx(0.7) and q["P2"] == pytest.approx(-0.1)
    assert q["P3"] == pytest.approx(0.609691, abs=1e-6)


def features_report(spark, folder):
    feats = jobs.product_features(spark, folder)
    return scoring.quality_score(feats).collect()


def test_missing_columns_named_together(spark, tmp_path):
    df = spark.createDataFrame([(1, "P1")], "row_order long, product_id string")
    df.write.parquet(str(tmp_path / "product_info.parquet"))
    with pytest.raises(MissingColumnsError) as err:
        read_catalogue(spark, str(tmp_path / "product_info.parquet"))
    assert "rating" in str(err.value) and "price_usd" in str(err.value)


def test_absent_shards_named_together(spark, tmp_path):
    with pytest.raises(FileNotFoundError) as err:
        read_review_shards(spark, [str(tmp_path / "a.parquet"), str(tmp_path / "b.parquet")])
    assert "a.parquet" in str(err.value) and "b.parquet" in str(err.value)


def test_shards_matched_by_name(spark, tmp_path):
    cols = ["row_order", "product_id", "rating", "is_recommended", "submission_time", "review_text",
            "review_title", "product_name", "brand_name", "price_usd"]
    first = spark.createDataFrame([(1, "P1", "5", "1", "2020-01-01", "text one", "t", "n", "b", "1")],
                                  ", ".join(f"{c} {'long' if c == 'row_order' else 'string'}" for c in cols))
    second = first.select(*reversed(cols)).withColumn("row_order", F.lit(2).cast("long")).drop("review_title")
    first.write.parquet(str(tmp_path / "a.parquet"))
    second.write.parquet(str(tmp_path / "b.parquet"))
    rows = read_review_shards(spark, [str(tmp_path / "a.parquet"), str(tmp_path / "b.parquet")]).orderBy(
        "row_order").collect()
    assert [r["product_id"] for r in rows] == ["P1", "P1"]
    assert [r["shard"] for r in rows] == [1, 2]
    assert rows[1]["review_title"] is None and rows[1]["rating"] == "5"


def test_dedup_invariant_under_repartition(spark, tiny):
    raw = read_review_shards(spark, [f"{tiny}/review_shard_{i}.parquet" for i in range(1, 6)])
    a = sorted(map(tuple, cleaning.clean_reviews(raw).collect()), key=repr)
    b = sorted(map(tuple, cleaning.clean_reviews(raw.repartition(7, "review_text")).collect()), key=repr)
    assert a == b


def test_no_python_udf_in_preparation(spark, tiny):
    plan = jobs.product_features(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_review_stats_partial_aggregation(spark, tiny):
    reviews = jobs.clean_reviews(spark, tiny)
    plan = features.review_stats(reviews)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_first_word_topics(spark):
    df = spark.createDataFrame([("P1", "dry skin here", 1), ("P1", "dry again now", 1), ("P1", "oily face x", 1),
                                ("P1", "great", 0)], "product_id string, review_text string, negative int")
    counts = scoring.topic_counts(scoring.first_word_topics(df))
    assert {(r[1], r[2]) for r in counts.collect()} == {("dry", 2), ("oily", 1)}
    top = scoring.top_topic_per_product(counts).collect()
    assert top[0]["top_complaint_topic"] == "dry"


def test_top_topic_ties_and_empty(spark):
    counts = spark.createDataFrame([("P1", "b", 2), ("P1", "a", 2), ("P1", "c", 1)],
                                   "product_id string, complaint_topic_name string, review_count long")
    assert scoring.top_topic_per_product(counts).first()["top_complaint_topic"] == "a"
    assert scoring.top_topic_per_product(counts.limit(0)).count() == 0


def test_minmax_rules(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, 4.0, 3.0), (3, None, 3.0)], "i int, x double, y double")
    out = {r["i"]: (r["mx"], r["my"]) for r in scoring.minmax_scaled(df, {"mx": F.col("x"), "my": F.col("y")}).collect()}
    assert out == {1: (0.5, 0.0), 2: (1.0, 0.0), 3: (0.0, 0.0)}


def test_text_cleaning_not_repeated_in_filters(spark, tiny):
    from shelfscope.plans.delivery import Delivery
    plan = Delivery(spark, tiny, share=False).reviews._jdf.queryExecution().executedPlan().toString()
    assert not any("Filter" in line and "regexp_replace" in line for line in plan.splitlines())


def test_rising_negative_change_point(spark):
    import datetime
    from shelfscope.operators import trends
    rows = []
    for m in range(24):
        month = datetime.date(2020 + m // 12, m % 12 + 1, 1)
        rows.append(("worse", month, 30, 3 if m < 12 else 15))
        rows.append(("steady", month, 30, 6))
    monthly = spark.createDataFrame(rows, "product_id string, month date, review_count long, negative_count long")
    out = {r["product_id"]: r for r in trends.rising_negative_products(monthly).collect()}
    assert out["worse"]["rising"] and out["worse"]["change_month"] == datetime.date(2021, 1, 1)
    assert out["worse"]["earlier_rate"] == pytest.approx(0.1) and out["worse"]["later_rate"] == pytest.approx(0.5)
    assert not out["steady"]["rising"]


def test_no_review_text_is_sorted(spark, tiny):
    from shelfscope.plans import jobs
    plan = jobs.clean_reviews(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and not any(node in plan for node in ("Sort ", "SortAggregate", "SortMergeJoin"))
