"""The source audit against its reference SQL, on the given tables and on made-up rows."""

from pathlib import Path

import duckdb
import numpy as np
import pytest

from shelfscope.llm import queries, source_audit
from shelfscope.llm.source_audit import audit_sources, compare_runs, difference, runs

SQL = Path(source_audit.__file__).with_suffix(".sql").read_text()


def expected(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(SQL).fetchall())


def test_runs_sum_like_single_terms():
    rng = np.random.default_rng(1)
    one, other = (np.sort(rng.integers(1, 9, 50)) * 1000, np.repeat(rng.integers(1, 10**9, 10), 5))
    assert compare_runs(runs(one), runs(other), 50) == difference(one, other).sum()


@pytest.mark.parametrize("part, slice_counts", [("sf0.01", 2_000_000), ("odd", 2_000_000), ("odd", 500)])
def test_audit_matches_sql(spark, data_dir, monkeypatch, part, slice_counts):
    monkeypatch.setattr(source_audit, "SLICE_COUNTS", slice_counts)
    got = sorted(tuple(r) for r in queries.compare_sources(spark, f"{data_dir}/{part}").collect())
    assert got == expected(f"{data_dir}/{part}/documents.parquet")


def test_made_up_rows(spark, scratch_dir):
    rows = [("en", f"s{i % 3}", "Common WORD é" + " rare" * (i % 3), i) for i in range(30)]
    rows += [("xx", "only", "alone", 1), ("yy", "a", None, 2), ("yy", None, "12 34", 3), (None, None, "", 4), ("en", "silent", "", 5)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, value int")
    docs.coalesce(1).write.parquet(f"{scratch_dir}/docs")
    got = sorted(tuple(r) for r in audit_sources(docs).collect())
    assert got == expected(f"{scratch_dir}/docs/*.parquet")
    assert ("yy", "", "pair", "a", 0, 1) in got and any(r[1] == "silent" for r in got)
    assert audit_sources(docs.limit(0)).collect() == []
