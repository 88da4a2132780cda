"""Exact, seeded, repeatable row selection.

Every row gets a pseudo-random 64-bit draw: a hash of the seed and the row's
key. The rows with the smallest draws are chosen, so membership depends only on
seed and key, never on partitioning or cluster size, and any row can be chosen.

Choosing "the q smallest per group" with a window partitioned by group would
push each group (for a class label: half the table) through one task. Instead
the draws are bucketed by their top bits, bucket sizes are counted (a small
table), and the bucket holding the q-th draw is found by a running sum over that
small table. Only rows of that single boundary bucket are ranked exactly.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def seeded_draw(keys: list[str], seed: int) -> Column:
    """Deterministic 64-bit pseudo-random draw from the seed and the key columns."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(k) for k in keys])


def select_smallest(df: DataFrame, keys: list[str], quotas: DataFrame | None, seed: int,
                    group: str | None = None, quota: int | None = None, flag: str = "selected") -> DataFrame:
    """Flag, per group, the ``quota`` rows with the smallest seeded draws.

    ``quotas`` holds (group, quota) rows; without a group pass ``quota``.
    Ties in the draw are broken by the key columns. Returns ``df`` plus ``flag``.
    """
    draw = seeded_draw(keys, seed)
    g = F.col(group) if group else F.lit(0)
    d = df.withColumn("_g", g).withColumn("_draw", draw).withColumn("_bucket", F.shiftright("_draw", 64 - BUCKET_BITS))
    if quotas is None:
        quotas = d.sparkSession.createDataFrame([(0, int(quota))], "_g int, _quota bigint")
    else:
        quotas = quotas.select(F.col(group).alias("_g"), F.col("quota").cast("bigint").alias("_quota"))
    sizes = d.groupBy("_g", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("_g").orderBy("_bucket")
    # At most (groups x 2^16) rows.
    cum = (sizes.withColumn("_before", F.coalesce(F.sum("_n").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
           .join(F.broadcast(quotas), "_g"))
    # Per group: buckets entirely inside the quota, and the one bucket where it ends.
    boundary = (cum.where((F.col("_before") < F.col("_quota")) & (F.col("_before") + F.col("_n") > F.col("_quota")))
                .select("_g", F.col("_bucket").alias("_edge"), (F.col("_quota") - F.col("_before")).alias("_take")))
    full = cum.where(F.col("_before") + F.col("_n") <= F.col("_quota")).groupBy("_g").agg(F.max("_bucket").alias("_last_full"))
    limits = quotas.select("_g").join(full, "_g", "left").join(boundary, "_g", "left")
    marked = d.join(F.broadcast(limits), "_g", "left")
    at_edge = F.col("_bucket") == F.col("_edge")
    edge_rows = marked.where(at_edge)
    order = [F.col("_draw")] + [F.col(k) for k in keys]
    ranked_edge = edge_rows.withColumn("_r", F.row_number().over(Window.partitionBy("_g").orderBy(*order)))
    edge_flag = ranked_edge.withColumn(flag, F.col("_r") <= F.col("_take")).drop("_r")
    rest = marked.where(~at_edge | F.col("_edge").isNull()).withColumn(
        flag, F.coalesce(F.col("_bucket") <= F.col("_last_full"), F.lit(False)))
    return edge_flag.unionByName(rest).drop("_g", "_draw", "_bucket", "_last_full", "_edge", "_take")


def holdout_size(n: int, fraction: float) -> int:
    """ceil(fraction * n), computed exactly."""
    return math.ceil(Fraction(str(fraction)) * n)


def holdout_split(df: DataFrame, keys: list[str], fraction: float = 0.2, seed: int = 42,
                  flag: str = "in_holdout") -> DataFrame:
    """Flag exactly ceil(fraction * n) seeded rows as hold-out."""
    n = df.count()
    return select_smallest(df, keys, None, seed, quota=holdout_size(n, fraction), flag=flag)


def stratified_quotas(counts: dict, fraction: float) -> dict:
    """Hold-out size per class by largest remainder, keeping class shares.

    The total is ceil(fraction * n); each class first gets floor(total * n_c / n)
    and the remaining units go to the largest fractional remainders (ties to the
    smaller class value).
    """
    n = sum(counts.values())
    total = holdout_size(n, fraction)
    if n == 0:
        return {c: 0 for c in counts}
    exact = {c: Fraction(total * k, n) for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quota.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, keys: list[str], label: str, fraction: float = 0.2, seed: int = 42,
                     flag: str = "in_holdout") -> DataFrame:
    """Flag exactly ceil(fraction * n) seeded rows, stratified by ``label``.

    Only the per-class counts (one row per class) reach the driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = stratified_quotas(counts, fraction)
    quota_df = df.sparkSession.createDataFrame([(c, q) for c, q in quotas.items()], [label, "quota"])
    quota_df = quota_df.withColumn(label, F.col(label).cast(df.schema[label].dataType))
    return select_smallest(df, keys, quota_df, seed, group=label, flag=flag)


def capped_sample(df: DataFrame, keys: list[str], cap: int | None = 50000, seed: int = 42) -> DataFrame:
    """Exactly min(n, cap) distinct seeded rows; all rows when ``cap`` is None."""
    if cap is None:
        return df
    flagged = select_smallest(df, keys, None, seed, quota=cap, flag="_sampled")
    return flagged.where("_sampled").drop("_sampled")
