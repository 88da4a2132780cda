"""Column expressions for labels, flags and the product-health score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk thresholds: a product is "High" risk when both its negative rate and its
# rating shortfall are large, "Medium" when either is moderately large.
HIGH_NEGATIVE_RATE = 0.25
HIGH_RATING_GAP = -0.25
MEDIUM_NEGATIVE_RATE = 0.15
MEDIUM_RATING_GAP = -0.15

# Quality score weights of the min-max scaled inputs.
QUALITY_WEIGHTS = {
    "rating": 0.4,
    "log_review_count": 0.3,
    "positive_rate": 0.2,
    "negative_rate": -0.1,
}


def negative_label(rating: Column | str = "rating", recommended: Column | str = "is_recommended") -> Column:
    """1 when the review's rating is below 3 or the reviewer did not recommend.

    A missing recommendation counts as a recommendation.
    """
    r = F.col(rating) if isinstance(rating, str) else rating
    rec = F.col(recommended) if isinstance(recommended, str) else recommended
    return ((r < 3) | (F.coalesce(rec, F.lit(1.0)) == 0)).cast("int")


def flag_probability(col: Column | str, threshold: float = 0.5) -> Column:
    """1 when the probability reaches ``threshold`` (inclusive), else 0."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(threshold)).cast("int")


def risk_flag(negative_rate: Column | str = "negative_rate", rating_gap: Column | str = "rating_gap") -> Column:
    """'High', 'Medium' or 'Low'; a NULL input compares false."""
    rate = F.col(negative_rate) if isinstance(negative_rate, str) else negative_rate
    gap = F.col(rating_gap) if isinstance(rating_gap, str) else rating_gap
    high = F.coalesce((rate >= HIGH_NEGATIVE_RATE) & (gap <= HIGH_RATING_GAP), F.lit(False))
    medium = F.coalesce(rate >= MEDIUM_NEGATIVE_RATE, F.lit(False)) | F.coalesce(gap <= MEDIUM_RATING_GAP, F.lit(False))
    return F.when(high, "High").when(medium, "Medium").otherwise("Low")
