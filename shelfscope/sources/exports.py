"""Readers for the raw exports: one catalogue and an ordered list of review shards.

Exports are read by column name, never by position, with every value as text and
no type inference. Parquet exports carry a ``row_order`` column giving the line
position; CSV exports get one from their file order. Missing-value tokens become
NULL; every other value is kept byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import NA_TOKENS, na_to_null
from ..schema import CATALOGUE_COLUMNS, REVIEW_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when an export lacks columns the jobs require."""


@dataclass(frozen=True)
class ExportLayout:
    """Where the exports of one delivery live."""

    catalogue: str
    review_shards: tuple[str, ...]
    views: str | None = None

    @classmethod
    def in_folder(cls, folder: str, suffix: str = ".parquet", shards: int = 5) -> "ExportLayout":
        """The standard file names inside one delivery folder."""
        folder = folder.rstrip("/")
        return cls(
            catalogue=f"{folder}/product_info{suffix}",
            review_shards=tuple(f"{folder}/review_shard_{i}{suffix}" for i in range(1, shards + 1)),
            views=f"{folder}/dashboard_views.parquet",
        )


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one export as-is. CSV is read headed, all text, multi-line aware."""
    if path.endswith(".csv"):
        df = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("nullValue", "\u0000never\u0000")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
        # With multiLine a file is one task, so the generated id follows file order.
        return df.withColumn("row_order", F.monotonically_increasing_id())
    return spark.read.parquet(path)


def _as_text(df: DataFrame, columns: list[str], tokens=NA_TOKENS) -> list:
    present = set(df.columns)
    out = []
    for name in columns:
        if name in present:
            out.append(na_to_null(F.col(f"`{name}`"), tokens).alias(name))
        else:
            out.append(F.lit(None).cast("string").alias(name))
    return out


def read_catalogue(spark: SparkSession, path: str, tokens=NA_TOKENS) -> DataFrame:
    """The catalogue export: ``row_order`` and the ten required text columns.

    Fails with one error naming every absent required column.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"Missing catalogue export: {path}")
    df = read_text_table(spark, path)
    missing = [c for c in CATALOGUE_COLUMNS if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"Missing columns in catalogue export {path}: {missing}")
    return df.select(F.col("row_order").cast("bigint").alias("row_order"), *_as_text(df, CATALOGUE_COLUMNS, tokens))


def read_review_shards(spark: SparkSession, paths, tokens=NA_TOKENS, extra: tuple[str, ...] = ()) -> DataFrame:
    """All review shards as one text table, matched by column name.

    Adds ``shard`` (1-based position in ``paths``). A required column absent from
    one shard is NULL for its rows. Fails naming every absent shard, and naming
    every required column that no shard has. ``extra`` names optional columns to read too.
    """
    paths = list(paths)
    absent = [p for p in paths if not path_exists(spark, p)]
    if absent:
        raise FileNotFoundError(f"Missing review shards: {absent}")
    frames = [read_text_table(spark, p) for p in paths]
    seen = set().union(*(set(f.columns) for f in frames)) if frames else set()
    missing = [c for c in REVIEW_COLUMNS if c not in seen]
    if missing:
        raise MissingColumnsError(f"Missing columns in review shards: {missing}")
    combined = None
    for number, frame in enumerate(frames, start=1):
        # A CSV shard numbers its own lines; the shard's position comes first.
        before = number << 48 if paths[number - 1].endswith(".csv") else 0
        part = frame.select(
            (F.col("row_order").cast("bigint") + before).alias("row_order"),
            F.lit(number).cast("int").alias("shard"),
            *_as_text(frame, [*REVIEW_COLUMNS, *extra], tokens),
        )
        combined = part if combined is None else combined.unionByName(part)
    return combined


def required_column_report(spark: SparkSession, catalogue_path: str, shard_paths) -> DataFrame:
    """One row per required column: its source, name and whether it is present.

    A review column passes when at least one shard has it. Raises one error per
    source naming all of that source's missing columns.
    """
    catalogue_cols = set(read_text_table(spark, catalogue_path).columns)
    shard_cols = set()
    for p in shard_paths:
        shard_cols |= set(read_text_table(spark, p).columns)
    rows = [("catalogue", c, c in catalogue_cols) for c in CATALOGUE_COLUMNS]
    rows += [("reviews", c, c in shard_cols) for c in REVIEW_COLUMNS]
    errors = []
    for source in ("catalogue", "reviews"):
        missing = [c for s, c, ok in rows if s == source and not ok]
        if missing:
            errors.append(f"Missing columns in {source}: {missing}")
    if errors:
        raise MissingColumnsError("; ".join(errors))
    return spark.createDataFrame(rows, "source string, column_name string, present boolean")
