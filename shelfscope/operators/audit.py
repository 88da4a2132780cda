"""Audit of raw exports: which values are missing and which ones cleaning cannot read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import NA_TOKENS, to_number, to_time

NUMBER_COLUMNS = {"loves_count", "rating", "reviews", "price_usd", "is_recommended"}
TIME_COLUMNS = {"submission_time"}


def value_audit(exports: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row per source and column with its row, missing and unreadable counts.

    ``exports`` maps a source's name to its raw table and the columns to audit. A value is
    missing when it is NULL or a missing-value token, and unreadable when typing turns
    another value into NULL. ``commonest_unreadable`` is the most frequent such value, ties
    to the first in code-point order. An empty source has rows of zeros.
    """
    found = None
    for source, (table, columns) in exports.items():
        checks = []
        for name in columns:
            value = F.col(f"`{name}`").cast("string")
            missing = value.isNull() | value.isin(*NA_TOKENS)
            parsed = to_number(value) if name in NUMBER_COLUMNS else to_time(value) if name in TIME_COLUMNS else None
            bad = F.lit(None).cast("string") if parsed is None else F.when(~missing & parsed.isNull(), value)
            checks.append(F.struct(F.lit(name).alias("column_name"), missing.cast("int").alias("missing"), bad.alias("bad")))
        part = table.select(F.lit(source).alias("source"), F.explode(F.array(*checks)).alias("c")).select("source", "c.*")
        found = part if found is None else found.unionByName(part)
    by_value = found.groupBy("source", "column_name", "bad").agg(F.count("*").alias("n"), F.sum("missing").alias("missing"))
    figures = by_value.groupBy("source", "column_name").agg(
        F.sum("n").alias("rows"), F.sum("missing").alias("missing"),
        F.sum(F.when(F.col("bad").isNotNull(), F.col("n"))).alias("unreadable"),
        F.min(F.when(F.col("bad").isNotNull(), F.struct((-F.col("n")).alias("n"), "bad"))).alias("first"))
    listed = found.sparkSession.createDataFrame(
        [(source, name) for source, (_, columns) in exports.items() for name in columns],
        "source string, column_name string")
    return listed.join(figures, ["source", "column_name"], "left").select(
        "source", "column_name",
        *(F.coalesce(had, F.lit(0)).cast("bigint").alias(name) for had, name in (
            (F.col("rows"), "row_count"), (F.col("missing"), "missing_count"), (F.col("unreadable"), "unreadable_count"))),
        F.col("first.bad").alias("commonest_unreadable"))
