"""Cleaning operators for the catalogue and the reviews.

Deduplication keeps the earliest line of each key. It is written as a grouped
``min`` over a struct that starts with ``row_order``: an aggregate with a
map-side partial step, so a key repeated millions of times is collapsed before
the shuffle instead of being sorted inside one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import to_number, to_time
from ..functions.scoring import negative_label
from ..functions.text import clean_text, word_count
from ..schema import CATEGORY_COLUMNS, CLEAN_REVIEW_COLUMNS, PRODUCT_COLUMNS, UNKNOWN

PRICE_RANGE = (1.0, 500.0)
MIN_TEXT_LENGTH = 11


def keep_first(df: DataFrame, keys: list[str], order: str = "row_order") -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` value.

    Ties on ``order`` (which a well-formed export never has) are broken by the
    remaining columns, so the result is deterministic either way.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order] + rest])


def parse_products(first_rows: DataFrame) -> DataFrame:
    """Type the numeric catalogue columns and rename ``reviews`` to ``review_count``."""
    return first_rows.select(
        "row_order", "product_id", "product_name", "brand_name",
        to_number("loves_count").alias("loves_count"),
        to_number("rating").alias("rating"),
        to_number("reviews").alias("review_count"),
        to_number("price_usd").alias("price_usd"),
        *CATEGORY_COLUMNS,
    )


def price_in_range(price: Column, bounds=PRICE_RANGE) -> Column:
    """Inclusive price range test; a NULL price fails it."""
    return F.coalesce(price.between(bounds[0], bounds[1]), F.lit(False))


def fill_median(df: DataFrame, column: str, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Replace NULLs of ``column`` by the median of its non-NULL values.

    ``exact`` uses the exact median (mean of the two middle values on an even
    count); otherwise a bounded-memory approximate percentile.
    """
    stat = F.median(column) if exact else F.percentile_approx(column, 0.5, accuracy)
    med = df.agg(stat.cast("double").alias("_median"))
    return (df.crossJoin(F.broadcast(med))
            .withColumn(column, F.coalesce(F.col(column), F.col("_median")))
            .drop("_median"))


def screened_products(raw: DataFrame, price_bounds=PRICE_RANGE) -> DataFrame:
    """Catalogue rows after deduplication, typing and the price filter (no fills)."""
    first = keep_first(raw, ["product_id"])
    typed = parse_products(first)
    return typed.where(price_in_range(F.col("price_usd"), price_bounds)).drop("row_order")


def clean_products(raw: DataFrame, price_bounds=PRICE_RANGE, exact_median: bool = True) -> DataFrame:
    """One clean row per product id.

    In order: keep the first line of each id (even if it fails later checks),
    parse numbers, keep prices within the bounds, fill missing brand and
    categories with 'Unknown' and missing counts with 0, then fill missing
    ratings with the median of the surviving ratings.
    """
    kept = screened_products(raw, price_bounds)
    filled = kept.fillna({"brand_name": UNKNOWN, **{c: UNKNOWN for c in CATEGORY_COLUMNS},
                          "review_count": 0.0, "loves_count": 0.0})
    return fill_median(filled, "rating", exact=exact_median).select(*PRODUCT_COLUMNS)


def product_rejections(raw: DataFrame, price_bounds=PRICE_RANGE) -> DataFrame:
    """Raw catalogue rows that cleaning drops, with the reason.

    'duplicate' when the row is not the first line of its id, else 'price'.
    """
    firsts = raw.groupBy("product_id").agg(F.min("row_order").alias("_first_order"))
    tagged = raw.join(firsts, "product_id", "left")
    is_first = F.col("row_order") == F.col("_first_order")
    reason = F.when(~is_first, "duplicate").when(~price_in_range(to_number("price_usd"), price_bounds), "price")
    return (tagged.select("row_order", "product_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Parse review numbers and times and clean the text; no rows dropped.

    ``_text_length`` is the cleaned text's length, computed in the same
    projection as the text so the cleaning runs once per row.
    """
    cleaned = clean_text("review_text")
    return raw.select(
        "row_order", "product_id",
        to_number("rating").alias("rating"),
        to_number("is_recommended").alias("is_recommended"),
        to_time("submission_time").alias("submission_time"),
        F.col("review_text").alias("raw_text"),
        cleaned.alias("review_text"),
        F.length(cleaned).alias("_text_length"),
        F.coalesce(F.col("review_title"), F.lit("")).alias("review_title"),
        "product_name", "brand_name",
        to_number("price_usd").alias("price_usd"),
    )


def first_review_lines(raw: DataFrame, min_length: int = MIN_TEXT_LENGTH) -> DataFrame:
    """The lines to keep: ``row_order`` of the first rated one of each ``product_id`` and cleaned text.

    Texts are compared by ``digest``, which has 16 bytes, so only small rows of one size are grouped.
    """
    rated = raw.where(F.col("product_id").isNotNull() & to_number("rating").isNotNull())
    keys = rated.select("row_order", "product_id", clean_text("review_text").alias("text")).select(
        "row_order", "product_id", F.unhex(F.md5("text")).alias("digest"), F.length("text").alias("length"))
    # The length is an aggregate, not a key: a filter on a key would move down and clean each text twice.
    first = keys.groupBy("product_id", "digest").agg(F.min("row_order").alias("row_order"), F.min("length").alias("length"))
    return first.where(F.col("length") >= min_length).drop("length")


def fetch_reviews(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """The raw lines whose ``row_order`` is in ``lines``, typed and with clean texts.

    ``row_order`` must be unique in both. The other columns of ``lines`` are ignored.
    """
    # A hash join reads the texts as they come, where a merge join would sort them.
    wanted = lines.select("row_order").hint("shuffle_hash")
    return typed_reviews(raw.join(wanted, "row_order")).drop("raw_text", "_text_length")


def deduplicated_reviews(raw: DataFrame, min_length: int = MIN_TEXT_LENGTH) -> DataFrame:
    """Typed reviews that pass every check, earliest row per (product id, cleaned text).

    The lines to keep are found first; only they are fetched and typed in full. No review
    text is sorted or grouped. ``row_order`` must be unique over all exports.
    """
    return fetch_reviews(raw, first_review_lines(raw, min_length))


def label_reviews(deduplicated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the rule-based ``negative`` label and the word count; ``keep`` names columns to keep beside the clean ones."""
    return (deduplicated
            .withColumn("negative", negative_label("rating", "is_recommended"))
            .withColumn("review_length", word_count("review_text"))
            .select(*CLEAN_REVIEW_COLUMNS, *keep))


def clean_reviews(raw: DataFrame, min_length: int = MIN_TEXT_LENGTH) -> DataFrame:
    """One clean, labelled row per (product id, cleaned text).

    In order: parse numbers and times, drop rows without id, rating or text,
    clean the text, drop short texts, keep the earliest row of each key, label.
    """
    return label_reviews(deduplicated_reviews(raw, min_length))


def review_rejections(raw: DataFrame, min_length: int = MIN_TEXT_LENGTH, materialize=lambda df: df) -> DataFrame:
    """Raw review rows that cleaning drops, each with the first reason that applies.

    Texts are cleaned once and kept as digests; ``materialize`` may store those small
    rows, as finding copies reads them more than once.
    """
    typed = typed_reviews(raw)
    reason = (F.when(F.col("product_id").isNull(), "missing_product_id")
              .when(F.col("rating").isNull(), "missing_rating")
              .when(F.col("raw_text").isNull(), "missing_text")
              .when(F.col("_text_length") < min_length, "short_text"))
    tagged = materialize(typed.select("row_order", "product_id", F.unhex(F.sha2("review_text", 256)).alias("_text"),
                                      reason.alias("reason")))
    early = tagged.where(F.col("reason").isNotNull()).select("row_order", "product_id", "reason")
    passing = tagged.where(F.col("reason").isNull())
    firsts = passing.groupBy("product_id", "_text").agg(F.min("row_order").alias("_first_order"))
    duplicates = (passing.join(firsts, ["product_id", "_text"])
                  .where(F.col("row_order") != F.col("_first_order"))
                  .select("row_order", "product_id", F.lit("duplicate").alias("reason")))
    return early.unionByName(duplicates)


def review_text_features(raw: DataFrame) -> DataFrame:
    """Cleaned text and its word count for every raw review row."""
    return raw.select("row_order", clean_text("review_text").alias("clean_text")).withColumn(
        "word_count", word_count("clean_text"))
