"""Shares and rounding with portable, partition-independent semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    ``sign(x) * floor(abs(x) * 10^d + 0.5) / 10^d`` on doubles; it gives the
    same answer as the equivalent SQL in other engines, unlike ``round``,
    whose handling of binary halves differs between engines.
    """
    scale = float(10**digits)
    rounded = F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    # Beyond 1e15 a double has no fractional digits left to round, and the
    # integral floor would overflow; such values are returned unchanged.
    return F.when(F.abs(x) < F.lit(1e15), rounded).otherwise(x)


def pct_of(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` on doubles; null when ``whole`` is zero or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
