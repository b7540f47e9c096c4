"""Forecasts of volatility from exponentially weighted daily returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The decays to choose from: 0.80, 0.81 ... 1.00.
DECAYS = [k / 100 for k in range(80, 101)]


def _followed(squares: Column, decay: Column) -> Column:
    """``struct<total, weight, error, n>`` after all squared returns: the weighted sum and weights behind the next
    forecast, and the squared errors of the forecasts made so far."""
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("error"), F.lit(0).cast("long").alias("n"))

    def step(at: Column, x: Column) -> Column:
        missed = F.when(at["n"] > 0, x - at["total"] / at["weight"]).otherwise(0.0)
        return F.struct(
            (x + decay * at["total"]).alias("total"),
            (1.0 + decay * at["weight"]).alias("weight"),
            (at["error"] + missed * missed).alias("error"),
            (at["n"] + 1).alias("n"),
        )

    return F.aggregate(squares, start, step)


def volatility_forecast(returns: DataFrame, decays: list[float] = DECAYS) -> DataFrame:
    """Volatility of each symbol's next daily return: ``(id, n, last_day, decay, forecast_volatility)``.

    ``returns(id, day, r)`` has one row per symbol and day. A forecast is the weighted mean of the squared returns so far,
    the newest weighing 1 and each earlier one ``decay`` times the next. All symbols share the decay of the
    lowest sum of errors, where a symbol's error is the mean squared error of its forecasts over the squared mean
    of its squared returns. Symbols with fewer than two returns are left out; those whose returns are all 0 don't count
    for the decay. A symbol has at most one return a day, so its series fits in a row.
    """
    series = returns.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("day", (F.col("r") * F.col("r")).alias("x")))).alias("s"))
    series = series.filter(F.size("s") >= 2).select("id", F.size("s").cast("long").alias("n"), F.element_at("s", -1)["day"].alias("last_day"), F.col("s.x").alias("squares"))
    tried = series.select("id", "n", "squares", F.explode(F.array(*map(F.lit, decays))).alias("decay"))
    mean = F.aggregate("squares", F.lit(0.0), lambda a, x: a + x) / F.col("n")
    tried = tried.select("decay", mean.alias("mean"), "n", _followed(F.col("squares"), F.col("decay"))["error"].alias("error")).filter("mean > 0")
    error = F.sum(F.col("error") / (F.col("n") - 1) / (F.col("mean") * F.col("mean")))
    best = tried.groupBy("decay").agg(error.alias("error")).orderBy("error", "decay").first()  # a row for each decay
    chosen = F.lit(best["decay"] if best else decays[0])
    ahead = series.select("id", "n", "last_day", chosen.alias("decay"), _followed(F.col("squares"), chosen).alias("f"))
    return ahead.select("id", "n", F.date_from_unix_date("last_day").alias("last_day"), "decay", F.sqrt(F.col("f.total") / F.col("f.weight")).alias("forecast_volatility"))
