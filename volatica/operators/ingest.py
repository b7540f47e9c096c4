"""Ingest: coin catalog and daily price histories to ticks, plus history analyses.

The catalog is a set of landed pages, each a map of symbol to coin name; only
the keys matter. A history response holds one symbol's daily bars in one quote
currency, oldest first. Symbols compare exactly: case, white space and Unicode
are significant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volatica.functions.formatting import double_text

USD = "USD"


def symbol_universe(catalog: DataFrame) -> DataFrame:
    """Distinct symbols over all catalog pages: ``(id)``. Null and empty maps add nothing."""
    return catalog.select(F.explode(F.map_keys("coins")).alias("id")).distinct()


def daily_history_scan(history: DataFrame, symbols: DataFrame, currency: str = USD) -> DataFrame:
    """History responses in ``currency`` (exact text) of the universe's symbols.

    Every matching response is kept, including refetches, error responses and
    empty bars: ``(history_id, id, fetched_at, bars)``.
    """
    picked = history.filter(F.col("currency") == F.lit(currency)).select(
        "history_id", F.col("symbol").alias("id"), "fetched_at", "bars"
    )
    return picked.join(symbols.select("id"), "id", "left_semi").select("history_id", "id", "fetched_at", "bars")


def close_ticks(scan: DataFrame) -> DataFrame:
    """One tick per bar with a close, in list order: ``(history_id, id, bar_index, price)``.

    ``bar_index`` is the 0-based position in the original list, so skipped bars
    still count for positions. Zeros and repeated closes stay.
    """
    bars = scan.select("history_id", "id", F.posexplode("bars.close").alias("bar_index", "price"))
    return bars.filter(F.col("price").isNotNull())


def ingest_ticks(catalog: DataFrame, history: DataFrame, seq_base: int = 0, currency: str = USD) -> DataFrame:
    """Tick log records from the catalog and histories: ``(key, history_id, bar_index, value, seq)``.

    ``value`` is the close as the shortest text that reads back as the same
    double. ``seq`` is ``seq_base`` plus the bars of the symbol's responses with
    a smaller ``history_id`` plus ``bar_index``: unique per key, rising within a
    response, and the same on a re-run of the same input. A later run passes a
    ``seq_base`` above the log's highest offset, so its records come after.
    """
    scan = daily_history_scan(history, symbol_universe(catalog), currency)
    # Only sizes are windowed, never the bars themselves.
    sizes = scan.select("id", "history_id", F.greatest(F.coalesce(F.size("bars.close"), F.lit(0)), F.lit(0)).alias("size"))
    earlier = Window.partitionBy("id").orderBy("history_id").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("history_id", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return close_ticks(scan).join(first, "history_id").select(
        F.col("id").alias("key"),
        "history_id",
        "bar_index",
        double_text(F.col("price")).alias("value"),
        (F.lit(seq_base).cast("long") + F.col("first") + F.col("bar_index")).alias("seq"),
    )


def history_closes(history: DataFrame) -> DataFrame:
    """Every bar with a non-null close of every response: ``(id, currency, history_id, time, price)``."""
    # Naming the two fields keeps the others out of the scan.
    bars = history.select(
        F.col("symbol").alias("id"),
        "currency",
        "history_id",
        F.explode(F.arrays_zip("bars.time", "bars.close")).alias("bar"),
    )
    closes = bars.select(
        "id", "currency", "history_id", F.col("bar.time").alias("time"), F.col("bar.close").alias("price")
    )
    return closes.filter(F.col("price").isNotNull())


def history_volatility_by_currency(history: DataFrame) -> DataFrame:
    """Volatility of daily closes per symbol and quote currency: ``(id, currency, n, volatility)``.

    All responses count, whatever their status or catalog membership.
    """
    p = F.col("price")
    return history_closes(history).groupBy("id", "currency").agg(
        F.count(p).alias("n"), F.regr_sxx(p, p).alias("volatility")
    )


def catalog_coverage(catalog: DataFrame, history: DataFrame, currency: str = USD) -> DataFrame:
    """Per catalog symbol, its fetches and usable closes in ``currency``: ``(id, usd_fetches, usd_closes)``.

    Symbols without history get zeros.
    """
    closes = F.coalesce(F.size(F.filter("bars.close", lambda x: x.isNotNull())), F.lit(0))
    closes = F.when(F.col("bars").isNull(), F.lit(0)).otherwise(closes)
    per_symbol = (
        history.filter(F.col("currency") == F.lit(currency))
        .groupBy(F.col("symbol").alias("id"))
        .agg(F.count(F.lit(1)).alias("usd_fetches"), F.sum(closes).cast("long").alias("usd_closes"))
    )
    return symbol_universe(catalog).join(per_symbol, "id", "left").select(
        "id",
        F.coalesce("usd_fetches", F.lit(0)).cast("long").alias("usd_fetches"),
        F.coalesce("usd_closes", F.lit(0)).cast("long").alias("usd_closes"),
    )


def refetch_close_conflicts(history: DataFrame) -> DataFrame:
    """Daily bars fetched by several responses whose closes disagree.

    ``(id, currency, time, fetches, min_close, max_close)`` per symbol, currency
    and bar time with closes from at least two responses that are not all equal.
    """
    bars = history_closes(history).filter(F.col("time").isNotNull())
    grouped = bars.groupBy("id", "currency", "time").agg(
        F.count_distinct("history_id").alias("fetches"),
        F.min("price").alias("min_close"),
        F.max("price").alias("max_close"),
    )
    return grouped.filter((F.col("fetches") >= 2) & (F.col("min_close") != F.col("max_close")))


def missing_days(scan: DataFrame, ticks: DataFrame) -> DataFrame:
    """Daily closes for the days on which the log has no tick of a symbol: ``(key, ts, value)``.

    ``scan`` is a ``daily_history_scan``, ``ticks(id, ts)`` the valid ticks of the log. Bars need a time and a finite close; zeros
    stay. Per symbol and UTC day the bar of the latest fetch counts, then of the highest ``history_id``, then the last
    in its list.
    """
    day = lambda time: F.floor(F.unix_micros(time) / F.lit(86_400_000_000))
    bars = scan.select("id", "fetched_at", "history_id", F.posexplode(F.arrays_zip("bars.time", "bars.close")).alias("at", "bar"))
    close, time = F.col("bar.close"), F.col("bar.time")
    usable = bars.filter(time.isNotNull() & close.isNotNull() & ~F.isnan(close) & (F.abs(close) != float("inf")))
    newest = usable.groupBy("id", day(time).alias("day")).agg(F.max_by("bar", F.struct("fetched_at", "history_id", "at")).alias("bar"))
    ticked = ticks.select("id", day(F.col("ts")).alias("day")).distinct()
    return newest.join(ticked, ["id", "day"], "left_anti").select(F.col("id").alias("key"), F.col("bar.time").alias("ts"), double_text(close).alias("value"))
