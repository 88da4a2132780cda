"""Jobs that follow a series of deliveries: risk flags over time, and intake of CSV exports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import REVIEW_COLUMNS
from ..session import checkpoint, new_output_dir
from ..sources.exports import ExportLayout, path_exists, read_catalogue, read_review_shards
from ..sources.sinks import write_parquet
from ..streaming.incremental import merge_review_batch, merged_reviews
from .delivery import Delivery


def record_risk_flags(spark: SparkSession, layout: ExportLayout, delivery: int, history: str) -> None:
    """Add one delivery's risk flags to the stored history; a recorded delivery stays as it is.

    Beside the history lies the table of clean reviews. Each delivery merges only its last
    shard into it, so every shard is cleaned once, however many deliveries follow.
    """
    path, table = f"{history}/delivery={delivery}", f"{history}_reviews"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    if not path_exists(spark, f"{table}/seq={delivery}/_SUCCESS"):
        new = read_review_shards(spark, layout.review_shards).where(F.col("shard") == len(layout.review_shards))
        merge_review_batch(spark, table, new, delivery)
    reviews = merged_reviews(spark, table, upto=delivery)
    report = Delivery(spark, layout=layout, reviews=checkpoint(reviews)).standin_report
    write_parquet(report.select("product_id", "risk_flag", F.col("review_volume").cast("bigint"), "negative_rate"), path)


def risk_flag_runs(flags: DataFrame) -> DataFrame:
    """Unbroken runs of deliveries in which a product keeps its flag, with the figures of the first one."""
    in_turn = Window.partitionBy("product_id").orderBy("delivery")
    changed = ~F.col("risk_flag").eqNullSafe(F.lag("risk_flag").over(in_turn)) | (F.row_number().over(in_turn) == 1)
    runs = flags.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(in_turn))
    first = F.min(F.struct("delivery", "risk_flag", "review_volume", "negative_rate"))
    return runs.groupBy("product_id", "_run").agg(first.alias("f"), F.max("delivery").alias("to_delivery")).select(
        "product_id", F.col("f.delivery").alias("from_delivery"), "to_delivery", "f.risk_flag", "f.review_volume",
        "f.negative_rate")


def risk_flag_history(spark: SparkSession, folder: str, history: str | None = None) -> DataFrame:
    """How each product's risk flag changed as the review shards came in, one after another.

    Delivery k is the catalogue with the first k shards. Its flags are stored under
    ``history``; a later call with the same folder adds only the deliveries it lacks.
    """
    layout = Delivery(spark, folder).layout
    history = history or new_output_dir(spark, "risk_flag_history")
    for k in range(1, len(layout.review_shards) + 1):
        record_risk_flags(spark, replace(layout, review_shards=layout.review_shards[:k]), k, history)
    flags = spark.read.schema("product_id string, risk_flag string, review_volume bigint, negative_rate double, "
                              "delivery int").parquet(history)
    return risk_flag_runs(flags)


def convert_csv_delivery(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Turn a folder of CSV exports into Parquet tables that keep the order of the lines.

    Writes the catalogue and each review shard under ``out``, where every other job can
    read them, and returns all review records with their shard and their place in its file.
    Fails naming every absent file, or every missing required column.
    """
    given = ExportLayout.in_folder(folder, ".csv")
    absent = [path for path in (given.catalogue, *given.review_shards) if not path_exists(spark, path)]
    if absent:
        raise FileNotFoundError(f"Missing exports: {absent}")
    made = ExportLayout.in_folder(out or new_output_dir(spark, "converted_delivery"))
    catalogue, reviews = read_catalogue(spark, given.catalogue), read_review_shards(spark, given.review_shards)
    write_parquet(catalogue, made.catalogue)
    for number, path in enumerate(made.review_shards, start=1):
        write_parquet(reviews.where(F.col("shard") == number).drop("shard"), path)
    in_file = F.col("row_order").bitwiseAND((1 << 48) - 1) + 1
    return read_review_shards(spark, made.review_shards).select("shard", in_file.alias("line"), *REVIEW_COLUMNS)
