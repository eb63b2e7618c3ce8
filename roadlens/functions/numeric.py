"""Numeric column rules shared by the plan and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_missing(c: Column | str) -> Column:
    """Null, NaN and +/-infinity become 0."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0)).otherwise(x)


def safe_share(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, 0 where the division is undefined."""
    q = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return zero_if_missing(F.coalesce(q, F.lit(0.0))).cast("double")


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even, scale back (0.125 -> 0.12)."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


# Silhouette bands for grading how clearly plans separate, closed at the top:
# above 0.70 strong, above 0.50 reasonable, above 0.25 weak, otherwise none.
SILHOUETTE_BANDS = ((0.70, "strong"), (0.50, "reasonable"), (0.25, "weak"))


def silhouette_band(score: Column | str) -> Column:
    s = _col(score)
    out = F.when(s.isNull(), F.lit(None).cast("string"))
    for bound, name in SILHOUETTE_BANDS:
        out = out.when(s > bound, F.lit(name))
    return out.otherwise(F.lit("none"))
