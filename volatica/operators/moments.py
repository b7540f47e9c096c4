"""Per-symbol moments and volatility: final values and per-tick running values.

Final values (``price_moments``, ``volatility``) are one grouped aggregate. Its
partial aggregation runs before the shuffle, so a hot symbol ships one small
state per input partition, not its rows.

Running values (``running_moments``, ``running_volatility``) give each tick the
state of its symbol after that tick: a cumulative window ordered by ``seq``. A
plain ``Window.partitionBy('id')`` would put every tick of a hot symbol in one
task, so the window is split into chunks of ``seq`` values:

1. each ``(id, chunk)`` group gets its own cumulative window (bounded size);
2. each chunk's totals ``(n, sum, sum_sq, mean, m2)`` form a small table whose
   exclusive prefix over earlier chunks is a window on that small table;
3. a tick's state is the chunk prefix merged with its in-chunk running state
   (Chan, Golub and LeVeque), which keeps ``m2`` stable.

The chunk width bounds the rows one task holds for one group, whatever the skew.
Ticks are cut by ``seq`` alone, so nothing has to be counted first. A chunk spans
millions of records of the log, so its symbols have many ticks each and the small
table stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volatica.functions.stats import merged_m2, moment_aggs, power_sum_volatility
from volatica.operators.spread import spread

# seq values per chunk of the running window: at most this many ticks of one
# symbol are held by one task for one window group.
DEFAULT_CHUNK_SPAN = 1 << 22

_PREFIX = {"n": "_pn", "price_sum": "_ps", "price_sum_sq": "_pss", "m2": "_pm2"}


def price_moments(ticks: DataFrame, key: str = "id", price: str = "price") -> DataFrame:
    """Count, sum, sum of squares and m2 of each key's prices: ``(id, n, price_sum, price_sum_sq, m2)``.

    IEEE rules apply: a NaN price makes all four NaN; an infinite price makes
    the sums infinite (or NaN) and m2 NaN.
    """
    return ticks.groupBy(key).agg(*moment_aggs(price))


def continued_moments(ticks: DataFrame, prior: DataFrame) -> DataFrame:
    """``price_moments`` of the symbols with ticks, each continued from its row in ``prior`` if it has one."""
    new = price_moments(ticks).select("id", F.lit(0).alias("_chunk"), *[F.col(c).alias(p) for c, p in _PREFIX.items()])
    return _after(prior, new, "id").select("id", *[F.col(p).alias(c) for c, p in _PREFIX.items()])


def volatility(ticks: DataFrame, key: str = "id", price: str = "price") -> DataFrame:
    """Each key's volatility, the sum of squared deviations of its prices: ``(id, n, volatility)``.

    Computed stably; 0 after one tick; NaN if any price is NaN or infinite.
    """
    p = F.col(price)
    return ticks.groupBy(key).agg(F.count(p).alias("n"), F.regr_sxx(p, p).alias("volatility"))


def refreshed_volatility(logged: DataFrame, appended: DataFrame, key: str = "id", price: str = "price") -> DataFrame:
    """Each key's volatility over logged and appended ticks: ``(id, logged, appended, n, volatility)``."""
    p = F.col(price)
    both = logged.select(key, p, F.lit(False).alias("_new")).unionByName(appended.select(key, p, F.lit(True).alias("_new")))
    return both.groupBy(key).agg(
        F.count_if(~F.col("_new")).alias("logged"),
        F.count_if(F.col("_new")).alias("appended"),
        F.count(p).alias("n"),
        F.regr_sxx(p, p).alias("volatility"),
    )


def volatility_power_sums(ticks: DataFrame, key: str = "id", price: str = "price") -> DataFrame:
    """Each key's volatility by ``S2 - S1^2/n`` on plain double sums: ``(id, n, volatility)``.

    Matches what is derived from published moments snapshots; unclamped.
    """
    p = F.col(price)
    agg = ticks.groupBy(key).agg(F.count(p).alias("n"), F.sum(p).alias("s1"), F.sum(p * p).alias("s2"))
    return agg.select(key, "n", power_sum_volatility(F.col("n"), F.col("s1"), F.col("s2")).alias("volatility"))


def volatility_record(vol: DataFrame, clock: Column | str | None = None) -> DataFrame:
    """Published result rows: the input plus ``created``, the clock as epoch-millisecond text.

    ``clock`` is a timestamp column or an ISO-8601 instant; by default the
    processing time, one value for all rows of a query (and of a micro-batch).
    """
    if clock is None:
        ts = F.current_timestamp()
    elif isinstance(clock, str):
        ts = F.lit(clock).cast("timestamp")
    else:
        ts = clock
    return vol.withColumn("created", F.unix_millis(ts).cast("string"))


def _chunk_of(order: str, chunk_span: int) -> Column:
    return F.expr(f"`{order}` div {int(chunk_span)}")


def _chunked(ticks: DataFrame, key: str, order: str, chunk_span: int) -> DataFrame:
    """Hash-partition ticks by ``(key, chunk)`` and drop landed copies on that partitioning.

    More ticks make more partitions, so the memory of a task doesn't grow with the log.

    Keys and order values are filtered to non-null first, so that the later
    self-join infers no extra filters and Spark reuses this one shuffle for both
    of its sides.
    """
    keyed = ticks.filter(F.col(key).isNotNull() & F.col(order).isNotNull())
    with_chunk = keyed.withColumn("_chunk", _chunk_of(order, chunk_span))
    return spread(with_chunk, key, "_chunk").dropDuplicates([key, "_chunk", order])


def running_moments(
    ticks: DataFrame,
    key: str = "id",
    order: str = "seq",
    price: str = "price",
    chunk_span: int = DEFAULT_CHUNK_SPAN,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Each key's moments after every tick, in ``order``: ``(id, seq, n, price_sum, price_sum_sq, m2)``.

    Copies of a tick (same ``order`` value) count once. The row with the highest
    ``order`` of each key equals its ``price_moments`` row.

    ``prior`` continues saved state: one row per key ``(id, n, price_sum,
    price_sum_sq, m2)`` that stands before all of the key's ticks here. It joins
    the small chunk table, never the ticks.
    """
    t = _chunked(ticks, key, order, chunk_span)
    p = F.col(price)

    local_w = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = t.select(
        key,
        order,
        "_chunk",
        F.count(p).over(local_w).alias("_ln"),
        F.sum(p).over(local_w).alias("_ls"),
        F.sum(p * p).over(local_w).alias("_lss"),
        F.regr_sxx(p, p).over(local_w).alias("_lm2"),
    )

    prefix = _chunk_prefix(t, key, price)
    if prior is not None:
        prefix = _after(prior, prefix, key)
    # Every (key, chunk) of the ticks has a prefix row; a left join keeps the
    # tick side free of inferred filters, so both sides share one shuffle.
    joined = local.join(prefix, [key, "_chunk"], "left")

    n = F.col("_pn") + F.col("_ln")
    m2 = merged_m2(
        F.col("_pn"),
        F.try_divide(F.col("_ps"), F.col("_pn")),
        F.col("_pm2"),
        F.col("_ln"),
        F.try_divide(F.col("_ls"), F.col("_ln")),
        F.col("_lm2"),
    )
    return joined.select(
        key,
        order,
        n.alias("n"),
        (F.col("_ps") + F.col("_ls")).alias("price_sum"),
        (F.col("_pss") + F.col("_lss")).alias("price_sum_sq"),
        m2.alias("m2"),
    )


def _after(prior: DataFrame, prefix: DataFrame, key: str) -> DataFrame:
    """The chunk prefixes with each key's saved state merged in; a key without one starts from zero."""
    saved = prior.select(
        F.col(key),
        F.col("n").alias("_sn"),
        F.col("price_sum").alias("_ss"),
        F.col("price_sum_sq").alias("_sss"),
        F.col("m2").alias("_sm2"),
    )
    n = F.coalesce(F.col("_sn"), F.lit(0))
    m2 = merged_m2(
        n,
        F.try_divide(F.col("_ss"), F.col("_sn")),
        F.col("_sm2"),
        F.col("_pn"),
        F.try_divide(F.col("_ps"), F.col("_pn")),
        F.col("_pm2"),
    )
    return prefix.join(saved, key, "left").select(
        key,
        "_chunk",
        (n + F.col("_pn")).alias("_pn"),
        (F.coalesce(F.col("_ss"), F.lit(0.0)) + F.col("_ps")).alias("_ps"),
        (F.coalesce(F.col("_sss"), F.lit(0.0)) + F.col("_pss")).alias("_pss"),
        m2.alias("_pm2"),
    )


def _chunk_prefix(t: DataFrame, key: str, price: str) -> DataFrame:
    """Per ``(key, chunk)``: totals of all earlier chunks of the key, m2 merged stably."""
    p = F.col(price)
    chunks = t.groupBy(key, "_chunk").agg(
        F.count(p).alias("_cn"),
        F.sum(p).alias("_cs"),
        F.sum(p * p).alias("_css"),
        F.regr_sxx(p, p).alias("_cm2"),
    )
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = chunks.select(
        "*",
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_pn"),
        F.coalesce(F.sum("_cs").over(before), F.lit(0.0)).alias("_ps"),
        F.coalesce(F.sum("_css").over(before), F.lit(0.0)).alias("_pss"),
    )
    # Merging chunk j into the prefix of chunks < j adds m2_j plus a non-negative
    # between-group term; summing those increments gives the prefix m2.
    step = merged_m2(
        F.col("_pn"),
        F.try_divide(F.col("_ps"), F.col("_pn")),
        F.lit(0.0),
        F.col("_cn"),
        F.try_divide(F.col("_cs"), F.col("_cn")),
        F.col("_cm2"),
    )
    return with_prev.withColumn("_step", step).select(
        key,
        "_chunk",
        "_pn",
        "_ps",
        "_pss",
        F.coalesce(F.sum("_step").over(before), F.lit(0.0)).alias("_pm2"),
    )


def running_volatility(
    ticks: DataFrame,
    key: str = "id",
    order: str = "seq",
    price: str = "price",
    chunk_span: int = DEFAULT_CHUNK_SPAN,
) -> DataFrame:
    """Each key's volatility after every tick: ``(id, seq, n, volatility)``; 0 for a key's first tick."""
    rm = running_moments(ticks, key, order, price, chunk_span)
    return rm.select(key, order, "n", F.col("m2").alias("volatility"))


def running_max_before(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    chunk_span: int = DEFAULT_CHUNK_SPAN,
) -> DataFrame:
    """Adds ``prior_max``: the largest ``value`` among rows of the same key with a lower ``order``.

    Split into ``order`` chunks like ``running_moments`` so a hot key never
    lands in a single task. Copies of a row (same ``key`` and ``order``) count
    once; they are dropped on the chunk partitioning.
    """
    t = _chunked(df, key, order, chunk_span)
    local_w = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = t.withColumn("_local_max", F.max(value).over(local_w))
    chunk_max = t.groupBy(key, "_chunk").agg(F.max(value).alias("_cmax"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select(key, "_chunk", F.max("_cmax").over(before).alias("_pmax"))
    return (
        local.join(prefix, [key, "_chunk"], "left")
        .withColumn("prior_max", F.greatest(F.col("_local_max"), F.col("_pmax")))
        .drop("_chunk", "_local_max", "_pmax")
    )


def daily_moments(ticks_ts: DataFrame, key: str = "id", price: str = "price", ts: str = "ts") -> DataFrame:
    """Each key's tick count and volatility per UTC calendar day of the tick time: ``(id, day, n, volatility)``.

    A tick that arrives late still counts in the day of its own timestamp.
    """
    p = F.col(price)
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))
    return ticks_ts.groupBy(F.col(key), day.alias("day")).agg(
        F.count(p).alias("n"), F.regr_sxx(p, p).alias("volatility")
    )


def merge_moments(state: DataFrame, ticks: DataFrame, key: str = "id", price: str = "price") -> DataFrame:
    """Add new ticks to saved per-key sums: ``(id, n, price_sum, price_sum_sq, volatility)``.

    ``state`` holds ``(id, n, price_sum, price_sum_sq)``; a key absent from one
    side counts as zeros there. Volatility is ``S2 - S1^2/n`` on the merged
    sums, the only form available when the state carries sums alone.
    """
    p = F.col(price)
    new = ticks.groupBy(key).agg(
        F.count(p).alias("_nn"), F.sum(p).alias("_ns"), F.sum(p * p).alias("_nss")
    )
    old = state.select(
        F.col(key), F.col("n").alias("_on"), F.col("price_sum").alias("_os"), F.col("price_sum_sq").alias("_oss")
    )
    j = old.join(new, key, "full_outer")
    n = F.coalesce(F.col("_on"), F.lit(0)) + F.coalesce(F.col("_nn"), F.lit(0))
    s = F.coalesce(F.col("_os"), F.lit(0.0)) + F.coalesce(F.col("_ns"), F.lit(0.0))
    ss = F.coalesce(F.col("_oss"), F.lit(0.0)) + F.coalesce(F.col("_nss"), F.lit(0.0))
    merged = j.select(key, n.alias("n"), s.alias("price_sum"), ss.alias("price_sum_sq"))
    return merged.withColumn(
        "volatility", power_sum_volatility(F.col("n"), F.col("price_sum"), F.col("price_sum_sq"))
    )
