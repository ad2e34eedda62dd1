"""Statistical scoring functions that safely handle zero-variance series."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

# Floating-point tolerance: deviations and differences below this are treated as zero.
EPSILON = 1e-9

# The median absolute deviation of a normal distribution, in standard deviations.
MAD_PER_STDDEV = 0.6745


def z_score(value: Column, center: Column, scale: Column) -> Column:
    """Return ``(value - center) / scale``; null if ``scale`` is null or below :data:`EPSILON`."""
    return when(scale >= EPSILON, try_divide(value - center, scale))


def meets_abs_threshold(score: Column, threshold: float) -> Column:
    """Return whether the absolute value of ``score`` is at least ``threshold``; false for null."""
    return coalesce(F.abs(score) >= threshold, lit(False))
