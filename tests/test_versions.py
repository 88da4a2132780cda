"""Versioned publishing: complete versions only, one at a time."""

import os

import pytest

from shelfscope.plans import jobs
from shelfscope.sources.versions import VersionedTables


def two_tables(value):
    def build(run):
        frame = run.spark.createDataFrame([(value,)], "x int")
        first = run.write("first", run.keep_for_now(frame))
        run.write("second", first)
    return build


def shown(tables):
    now = tables.latest()
    return now and (now.number, now.read("first").first().x, now.read("second").first().x)


def test_a_stopped_run_leaves_the_last_version(spark, scratch_dir):
    tables = VersionedTables(spark, scratch_dir)
    assert shown(tables) is None
    assert tables.publish(two_tables(10)) and shown(tables) == (1, 10, 10)
    reader = tables.latest()

    def stopped(run):
        run.write("first", run.spark.createDataFrame([(20,)], "x int"))
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        tables.publish(stopped)
    assert shown(tables) == (1, 10, 10)
    assert len([x for x in os.listdir(f"{scratch_dir}/runs") if not x.startswith(".")]) == 1
    assert tables.publish(two_tables(30), number=4) and shown(tables) == (4, 30, 30)
    assert not tables.publish(two_tables(99), number=4) and shown(tables) == (4, 30, 30)
    assert reader.read("second").first().x == 10, "an open reader keeps its version"
    assert not os.listdir(f"{scratch_dir}/work")


def test_preparing_again_replaces_the_tables_only_when_complete(spark, tiny, scratch_dir, monkeypatch):
    first = jobs.prepare_data(spark, tiny, out=scratch_dir).count()
    monkeypatch.setattr(jobs.feature_ops, "product_features", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.prepare_data(spark, tiny, out=scratch_dir)
    latest = VersionedTables(spark, scratch_dir).latest()
    assert latest.number == 1 and latest.read("product_features.parquet").count() == first > 0
