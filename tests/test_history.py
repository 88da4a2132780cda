"""Value audit, theme trends, risk-flag history and CSV intake on small tables and real exports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import audit, trends
from shelfscope.plans import history, jobs


def test_value_audit(spark):
    # made-up values, some of them malformed on purpose
    rows = [("1.5", "2020-02-30", "x"), ("five", "2020-01-01", None), ("five", None, "NA"), ("0x1", "soon", ""),
            ("1e999", "2020-02-30", "y"), (None, "NaN", "y")]
    table = spark.createDataFrame(rows, "rating string, submission_time string, brand_name string")
    columns = table.columns
    got = {(r[0], r[1]): tuple(r[2:]) for r in audit.value_audit(
        {"a": (table, columns), "empty": (table.limit(0), ["rating"])}).collect()}
    assert got == {("a", "rating"): (6, 1, 4, "five"), ("a", "submission_time"): (6, 2, 3, "2020-02-30"),
                   ("a", "brand_name"): (6, 3, 0, None), ("empty", "rating"): (0, 0, 0, None)}


def test_complaint_theme_trends(spark):
    rows = [("p1", dt.datetime(2024, 5, 3), 1), ("p1", dt.datetime(2024, 5, 31), 0), ("p2", dt.datetime(2024, 5, 9), 1),
            ("p2", dt.datetime(2024, 6, 1), 0), ("p2", dt.datetime(2024, 6, 2), 1), ("gone", dt.datetime(2024, 5, 1), 1)]
    labelled = spark.createDataFrame(rows, "product_id string, submission_time timestamp_ntz, complaint_topic_id int")
    products = spark.createDataFrame([("p1", "Skin"), ("p2", "Skin")], "product_id string, primary_category string")
    got = sorted(map(tuple, trends.complaint_theme_trends(labelled, products, ["dry", "smell", "price"]).collect()))
    assert got == [("Skin", dt.date(2024, 5, 1), 3, [1, 2, 0], "smell"), ("Skin", dt.date(2024, 6, 1), 2, [1, 1, 0], "dry")]


def test_risk_flag_runs(spark):
    rows = [("a", k, flag, k * 10, k / 10) for k, flag in enumerate(["Low", "Low", "High", "Low", "Low"], start=1)]
    flags = spark.createDataFrame(rows, "product_id string, delivery int, risk_flag string, review_volume bigint, negative_rate double")
    got = sorted(map(tuple, history.risk_flag_runs(flags).collect()))
    assert got == [("a", 1, 2, "Low", 10, 0.1), ("a", 3, 3, "High", 30, 0.3), ("a", 4, 5, "Low", 40, 0.4)]


def test_risk_flag_history_ends_with_the_report(spark, tiny, scratch_dir):
    first = sorted(map(tuple, history.risk_flag_history(spark, tiny, scratch_dir).collect()))
    last = {(r[0], r[3]) for r in first if r[2] == 5}
    assert last == {(r.product_id, r.risk_flag) for r in jobs.standin_report(spark, tiny).collect()}
    assert sorted(map(tuple, history.risk_flag_history(spark, tiny, scratch_dir).collect())) == first


def test_each_shard_is_cleaned_once(spark, tiny, scratch_dir, monkeypatch):
    from dataclasses import replace
    from shelfscope.plans.delivery import Delivery
    merged = []
    merge = history.merge_review_batch
    monkeypatch.setattr(history, "merge_review_batch", lambda *a: (merged.append(a[3]), merge(*a))[1])
    monkeypatch.setattr(history.Delivery, "raw_reviews", property(lambda self: 1 / 0))
    flags = history.risk_flag_history(spark, tiny, f"{scratch_dir}/history").count()
    assert flags and merged == [1, 2, 3, 4, 5]
    monkeypatch.undo()
    layout = Delivery(spark, tiny).layout
    want = Delivery(spark, layout=replace(layout, review_shards=layout.review_shards[:3])).standin_report
    got = spark.read.parquet(f"{scratch_dir}/history/delivery=3")
    key = ["product_id", "risk_flag", "negative_rate"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


def test_dashboard_report_shows_each_saved_view(spark, tiny):
    page = jobs.dashboard_report(spark, tiny)
    kpis = {r.view_id: r["row"] for r in page.where("panel = 'kpis'").collect()}
    products = F.get_json_object("row", "$.product_count").cast("long")
    counts = {r.view_id: r.n for r in page.where("panel = 'kpis'").select("view_id", products.alias("n")).collect()}
    points = {r.view_id: r["count"] for r in page.where("panel = 'risk_points'").groupBy("view_id").count().collect()}
    assert set(kpis) == {r.view_id for r in jobs.view_kpis(spark, tiny).collect()}
    assert {v: n for v, n in counts.items() if n} == points
