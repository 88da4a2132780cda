import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from shelfscope.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfscope-tests-")
    session = build_session("local[4]", "shelfscope-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="shelfscope-case-")


def write_delivery(spark, folder, products, reviews_by_shard, views=None):
    """Write a small export folder (catalogue, five shards, views) from Python rows."""
    import pyspark.sql.types as T
    prod_cols = ["row_order", "product_id", "product_name", "brand_name", "loves_count", "rating", "reviews",
                 "price_usd", "primary_category", "secondary_category", "tertiary_category"]
    schema = T.StructType([T.StructField("row_order", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in prod_cols[1:]])
    spark.createDataFrame(products, schema).write.mode("overwrite").parquet(f"{folder}/product_info.parquet")
    rev_cols = ["row_order", "product_id", "rating", "is_recommended", "submission_time", "review_text",
                "review_title", "product_name", "brand_name", "price_usd"]
    rschema = T.StructType([T.StructField("row_order", T.LongType())]
                           + [T.StructField(c, T.StringType()) for c in rev_cols[1:]])
    for i in range(1, 6):
        rows = reviews_by_shard.get(i, [])
        spark.createDataFrame(rows, rschema).write.mode("overwrite").parquet(f"{folder}/review_shard_{i}.parquet")
    vschema = ("view_id bigint, analyst string, saved_at timestamp_ntz, brands array<string>, "
               "categories array<string>, risk_flags array<string>")
    spark.createDataFrame(views or [], vschema).write.mode("overwrite").parquet(f"{folder}/dashboard_views.parquet")


def review_row(order, pid, rating, rec, text, when="2020-01-15", title=None):
    return (order, pid, rating, rec, when, text, title, "name", "brand", "10.0")
