import pytest
from pyspark.sql import functions as F

from shelfscope.plans import jobs
from shelfscope.sources import MissingColumnsError, required_column_report


def test_required_columns_report_and_failure(spark, tmp_path, tiny):
    shards = [f"{tiny}/review_shard_{i}.parquet" for i in range(1, 6)]
    ok = required_column_report(spark, f"{tiny}/product_info.parquet", shards).collect()
    assert len(ok) == 19 and all(r["present"] for r in ok)
    bad = spark.read.parquet(f"{tiny}/product_info.parquet").drop("rating", "reviews")
    bad.write.parquet(str(tmp_path / "product_info.parquet"))
    with pytest.raises(MissingColumnsError) as err:
        required_column_report(spark, str(tmp_path / "product_info.parquet"), shards)
    assert "rating" in str(err.value) and "reviews" in str(err.value)


def test_review_title_missing_from_one_shard_still_passes(spark, tiny):
    shards = [f"{tiny}/review_shard_{i}.parquet" for i in range(1, 6)]
    assert "review_title" not in spark.read.parquet(shards[3]).columns
    rows = required_column_report(spark, f"{tiny}/product_info.parquet", shards).where(
        F.col("column_name") == "review_title").collect()
    assert all(r["present"] for r in rows)


def test_required_columns_of_a_csv_delivery(spark, tiny, scratch_dir):
    for name in ["product_info", *(f"review_shard_{i}" for i in range(1, 6))]:
        spark.read.parquet(f"{tiny}/{name}.parquet").limit(5).write.option("header", True).csv(f"{scratch_dir}/{name}.csv")
    found = jobs.check_required_columns(spark, str(scratch_dir)).collect()
    assert found == jobs.check_required_columns(spark, tiny).collect()
