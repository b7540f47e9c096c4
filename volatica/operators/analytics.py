"""Reports over per-symbol results: top-k, approximate quantiles and distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_volatile(vol: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest volatilities, NaN left out: ``(rank, id, n, volatility)``.

    Ties break by id in code-point order. ``orderBy().limit()`` plans a
    distributed top-k, so only ``k`` rows per partition reach the final sort.
    """
    top = vol.filter(~F.isnan("volatility") & F.col("volatility").isNotNull()).orderBy(
        F.col("volatility").desc(), F.col("id").asc()
    ).limit(k)
    w = Window.orderBy(F.col("volatility").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "n", "volatility")


def approx_price_quantiles(ticks: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 95th percentile of each symbol's prices: ``(id, n, p50, p95)``.

    NaN prices are left out. Each value is one of the symbol's prices whose rank
    lies within ``n / accuracy`` of the exact rank (0.1% by default, a tenth of
    the 1% a report needs, with sketches a tenth the size of Spark's default);
    sketches merge across partitions, so a hot symbol is summarised before the
    shuffle.
    """
    clean = ticks.filter(~F.isnan("price"))
    q = clean.groupBy("id").agg(
        F.count("price").alias("n"),
        F.percentile_approx("price", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select("id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_daily_symbol_count(ticks_ts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols ticking per UTC day: ``(day, symbols)`` (HyperLogLog++)."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    return ticks_ts.groupBy(day.alias("day")).agg(F.approx_count_distinct("id", rsd).alias("symbols"))


def _is_finite(price) -> Column:
    return ~F.isnan(price) & (F.abs(price) != float("inf"))


def daily_bars(ticks_ts: DataFrame) -> DataFrame:
    """Open, high, low and close of each symbol's ticks per UTC day: ``(id, day, open, high, low, close, ticks)``.

    A tick belongs to the day of its own time, and comes in its order, however
    late it was logged. NaN and infinite prices are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    at = F.struct("ts", "seq")
    return ticks_ts.filter(_is_finite(F.col("price"))).groupBy("id", day.alias("day")).agg(
        F.min_by("price", at).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", at).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    )


def dominant_ticks(ticks: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Ticks without which more than ``least_share`` of their symbol's volatility would vanish.

    ``(id, seq, price, n, volatility, share)``. Symbols with fewer than three
    ticks, equal prices throughout, or a NaN or infinite price are left out.
    """
    p = F.col("price")
    # Distances from one of the symbol's prices keep their digits where prices are far from zero.
    origin = ticks.groupBy("id").agg(F.min(p).alias("origin"))
    stats = ticks.join(origin, "id").groupBy("id").agg(
        F.count(p).alias("n"),
        F.first("origin").alias("origin"),
        F.avg(p - F.col("origin")).alias("mean"),
        F.regr_sxx(p, p).alias("volatility"),
        F.min(p).alias("lowest"),
        F.max(p).alias("highest"),
        F.count_if(~_is_finite(p)).alias("odd"),
    )
    stats = stats.filter("n >= 3 and odd = 0 and lowest < highest").select("id", "n", "origin", "mean", "volatility")
    away = p - F.col("origin") - F.col("mean")
    share = F.col("n") / (F.col("n") - 1) * away * away / F.col("volatility")
    found = ticks.join(stats, "id").withColumn("share", share).filter(F.col("share") > least_share)
    return found.select("id", "seq", "price", "n", "volatility", "share")


def daily_returns(scan: DataFrame) -> DataFrame:
    """Logarithmic returns of daily closes: ``(id, day, r)``, ``day`` as days since 1970.

    Per symbol and UTC day the close of the latest fetch counts. A return needs a close on the calendar day before.
    """
    bars = scan.select(
        "id", "fetched_at", "history_id", F.posexplode(F.arrays_zip("bars.time", "bars.close")).alias("at", "bar")
    )
    close, time = F.col("bar.close"), F.col("bar.time")
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    usable = bars.filter(time.isNotNull() & (close > 0) & _is_finite(close))
    daily = usable.groupBy("id", day.alias("day")).agg(
        F.max_by(close, F.struct("fetched_at", "history_id", "at")).alias("close")
    )
    before = Window.partitionBy("id").orderBy("day")
    daily = daily.withColumns({"last_day": F.lag("day").over(before), "last": F.lag("close").over(before)})
    return daily.filter("last_day = day - 1").select("id", "day", F.log(F.col("close") / F.col("last")).alias("r"))


def daily_return_risk(scan: DataFrame) -> DataFrame:
    """Volatility of daily returns and beta against all symbols' mean return: ``(id, n, return_volatility, market_beta)``.

    Symbols with fewer than two ``daily_returns`` are left out; ``market_beta`` is null where the market's return never
    changed.
    """
    returns = daily_returns(scan)
    both = returns.join(returns.groupBy("day").agg(F.avg("r").alias("m")), "day")
    beta = F.when(F.min("m") < F.max("m"), F.regr_slope("r", "m"))
    risk = both.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("r").alias("return_volatility"), beta.alias("market_beta")
    )
    return risk.filter("n >= 2")
