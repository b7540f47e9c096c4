"""Moment aggregates and the volatility formulas.

Volatility here is the sum of squared deviations of a symbol's prices from
their mean, ``sum((x - mean)^2)``: not divided by the count, no square root,
price levels rather than returns. It grows with history length and price level.

Two ways to compute it:

* ``m2`` -- numerically stable: Spark's ``regr_sxx(x, x)`` keeps
  ``(n, mean, m2)`` per partition and merges partial states with the update of
  Chan, Golub and LeVeque, so it is exact for constant series and for prices
  far from zero (1e9+1, 1e9+2, 1e9+3 give 2).
* ``power_sum_volatility`` -- ``S2 - S1^2 / n`` on the plain sums. This is the
  formula applied to published moments snapshots, which carry only the sums;
  it can be slightly negative and loses precision at high price levels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment_aggs(price: str = "price") -> list[Column]:
    """Aggregates ``n, price_sum, price_sum_sq, m2`` over a price column."""
    p = F.col(price)
    return [
        F.count(p).alias("n"),
        F.sum(p).alias("price_sum"),
        F.sum(p * p).alias("price_sum_sq"),
        F.regr_sxx(p, p).alias("m2"),
    ]


def power_sum_volatility(n: Column, price_sum: Column, price_sum_sq: Column) -> Column:
    """``S2 - S1^2 / n`` in double arithmetic, unclamped."""
    return price_sum_sq - price_sum * price_sum / n.cast("double")


def merged_m2(n_a: Column, mean_a: Column, m2_a: Column, n_b: Column, mean_b: Column, m2_b: Column) -> Column:
    """m2 of the union of two disjoint groups from their counts, means and m2 (Chan et al.).

    A group with a count of 0 contributes nothing; its mean may be null.
    """
    n = (n_a + n_b).cast("double")
    delta = mean_b - mean_a
    cross = F.when((n_a > 0) & (n_b > 0), delta * delta * n_a.cast("double") * (n_b.cast("double") / n)).otherwise(
        F.lit(0.0)
    )
    return F.coalesce(m2_a, F.lit(0.0)) + F.coalesce(m2_b, F.lit(0.0)) + cross
