"""Changelogs: compaction to the newest record per key, snapshot analyses and
the JSON records that the engine publishes.

Compaction is one grouped ``max_by``: partial aggregation keeps a single
candidate per key and input partition before the shuffle, so a hot key costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volatica.functions.formatting import double_text, json_number, json_string
from volatica.functions.stats import power_sum_volatility
from volatica.operators.moments import DEFAULT_CHUNK_SPAN, running_max_before


def latest_by_key(df: DataFrame, key: str = "key", version: str = "seq", drop_null_keys: bool = True) -> DataFrame:
    """The newest row of each key by ``version``, as a compacted log keeps it. Columns unchanged."""
    cols = df.columns
    src = df.filter(F.col(key).isNotNull()) if drop_null_keys else df
    others = [c for c in cols if c != key]
    latest = src.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def latest_moments(moments: DataFrame) -> DataFrame:
    """Newest readable snapshot per symbol: ``(id, seq, n, price_sum, price_sum_sq)``.

    The highest ``seq`` wins even when its count is lower than an older one's.
    """
    snap = moments.select("id", "seq", "n", "price_sum", "price_sum_sq")
    return latest_by_key(snap, key="id", version="seq")


def volatility_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """``(id, n, volatility)`` with ``volatility = S2 - S1^2/n`` on each snapshot's sums."""
    return snapshots.select(
        "id", "n", power_sum_volatility(F.col("n"), F.col("price_sum"), F.col("price_sum_sq")).alias("volatility")
    )


def stale_snapshots(moments: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Snapshots re-sent out of order: ``(id, seq, n, prior_max_n)`` where ``n`` is below the
    largest ``n`` of the same symbol at a lower ``seq``. Equal counts are not stale.

    Landed copies of a snapshot may be passed in; they count once."""
    with_prior = running_max_before(moments.select("id", "seq", "n"), "id", "seq", "n", chunk_span)
    return with_prior.filter(F.col("n") < F.col("prior_max")).select(
        "id", "seq", "n", F.col("prior_max").alias("prior_max_n")
    )


def moments_json(n: Column, price_sum: Column, price_sum_sq: Column) -> Column:
    """``{"count":N,"sum":S,"sumOfSquares":Q}``; non-finite sums as JSON strings."""
    return F.concat(
        F.lit('{"count":'),
        n.cast("string"),
        F.lit(',"sum":'),
        json_number(price_sum),
        F.lit(',"sumOfSquares":'),
        json_number(price_sum_sq),
        F.lit("}"),
    )


def volatility_json(vol: Column, id_: Column, created: Column) -> Column:
    """``{"volatility":V,"id":"SYMBOL","created":"EPOCH_MS"}``; NaN volatility as the JSON string "NaN"."""
    return F.concat(
        F.lit('{"volatility":'),
        json_number(vol),
        F.lit(',"id":'),
        json_string(id_),
        F.lit(',"created":'),
        json_string(created),
        F.lit("}"),
    )


def tick_changelog(ticks: DataFrame) -> DataFrame:
    """Tick log records of typed ticks ``(id, seq, price)``: ``(key, seq, value)``, the price as JVM-style text."""
    return ticks.select(F.col("id").alias("key"), "seq", double_text(F.col("price")).alias("value"))


def moments_changelog(running: DataFrame) -> DataFrame:
    """Changelog records of running moments: ``(key, seq, value)`` with ``seq = n``.

    The symbol is only in the key; ``n`` is unique per key.
    """
    return running.select(
        F.col("id").alias("key"),
        F.col("n").alias("seq"),
        moments_json(F.col("n"), F.col("price_sum"), F.col("price_sum_sq")).alias("value"),
    )


def volatility_changelog(records: DataFrame, seq: str = "n") -> DataFrame:
    """Changelog records of volatility results ``(id, volatility, created)``: ``(key, seq, value)``.

    ``seq`` names the column that orders a key's records: ``n`` for results of every tick, the snapshot's own
    ``seq`` where older snapshots may be sent again.
    """
    return records.select(
        F.col("id").alias("key"),
        F.col(seq).alias("seq"),
        volatility_json(F.col("volatility"), F.col("id"), F.col("created")).alias("value"),
    )
