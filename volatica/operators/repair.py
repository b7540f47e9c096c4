"""Telling mistyped prices from real ones by the prices around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volatica.operators.analytics import _is_finite
from volatica.operators.moments import DEFAULT_CHUNK_SPAN, _chunked


def _median(values: Column) -> Column:
    """Median of a short array, the mean of the middle two if their number is even; null if there are none."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = lambda k: F.get(ordered, F.floor(k / 2).cast("int"))
    return (middle(n - 1) + middle(n)) / 2


def judged_ticks(ticks: DataFrame, neighbours: int = 5, factor: float = 3.0, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """``ticks(id, seq, price)`` with ``mistyped``: NaN, infinite, or far from the median of the prices around it.

    Far means above ``factor`` times the median or below that part of it. The median is that of the symbol's ``neighbours``
    finite prices before the tick and as many after it in ``seq`` order, mistyped ones included; without any the
    tick is fine. Copies of a tick count once. A symbol is cut into chunks; neighbours
    beyond a chunk's edge come from a small table of the prices at all edges.
    """
    rows = _chunked(ticks.select("id", "seq", "price"), "id", "seq", chunk_span)
    near = Window.partitionBy("id", "_chunk").orderBy("seq")
    prices = lambda a, b: F.collect_list("price").over(near.rowsBetween(a, b))
    rows = rows.filter(_is_finite(F.col("price"))).withColumns({"_before": prices(-neighbours, -1), "_after": prices(1, neighbours)})

    last = lambda values: F.slice(values, F.greatest(F.size(values) - neighbours, F.lit(0)) + 1, neighbours)
    first = lambda values: F.slice(values, 1, neighbours)
    edges = rows.groupBy("id", "_chunk").agg(
        F.max_by(last(F.concat("_before", F.array("price"))), "seq").alias("_end"),
        F.min_by(first(F.concat(F.array("price"), "_after")), "seq").alias("_start"),
    )
    # Every chunk here has a price, so as many chunks as neighbours hold enough of them.
    around = Window.partitionBy("id").orderBy("_chunk")
    edges = edges.select(
        "id",
        "_chunk",
        F.flatten(F.collect_list("_end").over(around.rowsBetween(-neighbours, -1))).alias("_earlier"),
        F.flatten(F.collect_list("_start").over(around.rowsBetween(1, neighbours))).alias("_later"),
    )
    rows = rows.join(edges, ["id", "_chunk"], "left")
    known = F.concat(last(F.concat("_earlier", "_before")), first(F.concat("_after", "_later")))
    median = rows.select("id", "seq", "price", _median(known).alias("m"))
    p, m = F.col("price"), F.col("m")
    finite = median.select("id", "seq", "price", F.coalesce((p > factor * m) | (p < m / factor), F.lit(False)).alias("mistyped"))
    odd = ticks.filter(~_is_finite(p)).select("id", "seq", "price", F.lit(True).alias("mistyped")).dropDuplicates(["id", "seq"])
    return finite.unionByName(odd)


def repaired_volatility(judged: DataFrame) -> DataFrame:
    """Volatility of what ``judged_ticks`` leaves of each symbol: ``(id, n, set_aside, volatility)``, null if nothing."""
    p = F.when(~F.col("mistyped"), F.col("price"))
    return judged.groupBy("id").agg(F.count(p).alias("n"), F.count_if("mistyped").alias("set_aside"), F.regr_sxx(p, p).alias("volatility"))
