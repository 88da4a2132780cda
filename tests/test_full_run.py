import json
import os

from shelfscope.plans import models
from shelfscope.schema import REPORT_COLUMNS


def test_full_run_publishes_and_resumes(spark, tiny, scratch_dir):
    out = f"{scratch_dir}/run"
    first = models.full_run(spark, tiny, out=out, rating_kind="forest")
    assert first.columns == REPORT_COLUMNS
    rows = sorted(map(tuple, first.collect()))
    for name in ["clean_products.csv", "clean_reviews.parquet", "product_features.parquet", "scored_reviews.parquet",
                 "product_intel.csv", "metrics.json", "models"]:
        assert os.path.exists(f"{out}/{name}"), name
    scored_cols = spark.read.parquet(f"{out}/scored_reviews.parquet").columns
    assert "complaint_topic_id" not in scored_cols and "negative_probability" in scored_cols
    doc_file = [f for f in os.listdir(f"{out}/metrics.json") if f.endswith(".json")][0]
    doc = json.loads(open(f"{out}/metrics.json/{doc_file}").read())
    assert set(doc) == {"sentiment", "rating", "topic_names", "n_products", "n_reviews"}
    assert len(doc["topic_names"]) == 5 and doc["rating"]["model_type"] == "RandomForestRegressor"
    assert all(-0.1 - 1e-9 <= r[REPORT_COLUMNS.index("quality_score")] <= 0.9 + 1e-9 for r in rows)
    report_order = [r["product_id"] for r in spark.read.option("header", True).csv(f"{out}/product_intel.csv")
                    .collect()]
    by_score = sorted(rows, key=lambda r: (-r[REPORT_COLUMNS.index("quality_score")], r[0]))
    assert report_order == [r[0] for r in by_score]
    again = sorted(map(tuple, models.full_run(spark, tiny, out=out, rating_kind="forest").collect()))
    assert again == rows
