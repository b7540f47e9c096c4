"""Reports that follow the time of a tick: the result known then, and the volatility of the days up to it.

A symbol's ticks are cut into blocks of time, each of which is a window group of its own, so that a hot symbol is spread
over many tasks. What earlier blocks contribute comes from a small table with one row per symbol and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volatica.functions.stats import merged_m2
from volatica.operators.spread import spread

HOUR = 3_600_000_000
DAY = 24 * HOUR
_EARLIEST, _NOW = Window.unboundedPreceding, Window.currentRow


def known_at_tick(ticks: DataFrame, results: DataFrame, block: int = HOUR) -> DataFrame:
    """Each tick with the newest result of its symbol at its time: ``(id, seq, price, result_seq, volatility)``.

    ``ticks(id, seq, price, ts)`` and ``results(id, seq, volatility, ts)``; copies share ``seq`` and count once. Of the
    results logged at the tick's time or before, the latest counts, of equally late ones that of the highest
    ``seq``. Both columns are null if there is none. ``block`` is in microseconds.
    """
    at = F.unix_micros("ts").alias("at")
    asked = ticks.select("id", "seq", at, F.lit(True).alias("tick"), "price", F.lit(None).cast("double").alias("volatility"))
    known = results.select("id", "seq", at, F.lit(False).alias("tick"), F.lit(None).cast("double").alias("price"), "volatility")
    rows = asked.unionByName(known.filter("id is not null and at is not null")).withColumn("block", F.floor(F.col("at") / F.lit(block)))
    rows = spread(rows, "id", "block").dropDuplicates(["id", "block", "tick", "seq"])
    rows = rows.withColumn("result", F.when(~F.col("tick"), F.struct("seq", "volatility")))

    # Results sort before ticks of the same time.
    within = Window.partitionBy("id", "block").orderBy("at", "tick", "seq").rowsBetween(_EARLIEST, _NOW)
    newest = rows.groupBy("id", "block").agg(F.max_by("result", F.when(~F.col("tick"), F.struct("at", "seq"))).alias("newest"))
    before = Window.partitionBy("id").orderBy("block").rowsBetween(_EARLIEST, -1)
    earlier = spread(newest, "id").select("id", "block", F.last("newest", ignorenulls=True).over(before).alias("earlier"))
    here = rows.withColumn("here", F.last("result", ignorenulls=True).over(within)).filter("tick")
    found = here.join(earlier, ["id", "block"], "left").withColumn("known", F.coalesce("here", "earlier"))
    return found.select("id", "seq", "price", F.col("known.seq").alias("result_seq"), F.col("known.volatility").alias("volatility"))


def _state() -> Column:
    """Count, mean and m2 of the prices, as an aggregate."""
    p = F.col("price")
    return F.struct(F.count(p).alias("n"), F.avg(p).alias("mean"), F.regr_sxx(p, p).alias("m2"))


def _over(window) -> Column:
    p = F.col("price")
    return F.struct(F.count(p).over(window).alias("n"), F.avg(p).over(window).alias("mean"), F.regr_sxx(p, p).over(window).alias("m2"))


def _merged(a: Column, b: Column) -> Column:
    """The state of two disjoint groups together; either may be null or empty."""
    zero = F.lit(0).cast("long")
    na, nb = F.coalesce(a["n"], zero), F.coalesce(b["n"], zero)
    mean = F.when(na == 0, b["mean"]).when(nb == 0, a["mean"]).otherwise(a["mean"] + (b["mean"] - a["mean"]) * (nb / (na + nb)))
    return F.struct((na + nb).alias("n"), mean.alias("mean"), merged_m2(na, a["mean"], a["m2"], nb, b["mean"], b["m2"]).alias("m2"))


def sliding_volatility(ticks: DataFrame, days: int = 30) -> DataFrame:
    """Each symbol's volatility over the ``days`` up to every tick: ``(id, seq, n, volatility)``.

    ``ticks(id, seq, price, ts)``; copies share ``seq`` and count once. Ticks follow their ``ts``: a window holds those later
    than ``days`` before the tick and not later than it, equal times included. A window is the end of one day,
    whole days, and the beginning of the tick's own day. Nothing is ever subtracted, so a huge or non-finite
    price leaves no trace once it has left the window.
    """
    at = F.unix_micros("ts")
    rows = ticks.select("id", "seq", "price", at.alias("at"), F.floor(at / F.lit(DAY)).alias("day"))
    rows = spread(rows, "id", "day").dropDuplicates(["id", "day", "seq"])

    of_day = Window.partitionBy("id", "day")
    begun = _over(of_day.orderBy("at").rangeBetween(_EARLIEST, _NOW))
    ended = _over(of_day.orderBy(F.desc("at")).rangeBetween(_EARLIEST, _NOW))
    both = rows.select("id", "day", "seq", "at", begun.alias("begun"), ended.alias("ended"))

    empty = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("mean"), F.lit(0.0).alias("m2"))
    between = Window.partitionBy("id").orderBy("day").rangeBetween(1 - days, -1)
    whole = rows.groupBy("id", "day").agg(_state().alias("state"))
    whole = whole.select("id", "day", F.aggregate(F.collect_list("state").over(between), empty, _merged).alias("whole"))

    # The end of a day is looked up by the ticks of the day that is ``days`` later: moved there, it is the one next in time.
    moved = both.select("id", (F.col("day") + days).alias("day"), F.lit(None).cast("long").alias("seq"), (F.col("at") + days * DAY).alias("at"), F.lit(None).cast(both.schema["begun"].dataType).alias("begun"), "ended")
    asked = both.withColumn("ended", F.lit(None).cast(both.schema["ended"].dataType))
    later = of_day.orderBy(F.desc("at"), F.desc(F.col("seq").isNotNull())).rowsBetween(_EARLIEST, _NOW)
    found = asked.unionByName(moved).withColumn("rest", F.last("ended", ignorenulls=True).over(later)).filter("seq is not null")
    found = found.join(whole, ["id", "day"], "left")
    state = _merged(_merged(F.col("rest"), F.col("whole")), F.col("begun"))
    return found.select("id", "seq", state.alias("state")).select("id", "seq", "state.n", F.col("state.m2").alias("volatility"))
