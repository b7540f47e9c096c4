"""Daily price bars published live: each once its day is over, and again when a late tick changes it.

A micro-batch is one delivery of the tick log. Bars so far are kept in a keyed table with the prices last published, so
a stop or a replay neither loses nor repeats a version. A delivery only takes up the bars of days that it has ticks of or
that it ends, so its work doesn't grow with the length of the history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatica.operators.analytics import _is_finite
from volatica.sources.commit import read_committed, write_once
from volatica.sources.keyed_table import STREAM_COMPACT_EVERY, KeyedTable
from volatica.sources.logs import tick_records, tick_rejects
from volatica.sources.tables import read_log_stream
from volatica.streaming.moments_stream import quarantine
from volatica.streaming.runner import StreamConfig, each_batch, run_query

_TICK = "struct<ts:timestamp,seq:bigint,price:double>"
_PRICES = ("open", "high", "low", "close")
COLUMNS = ("bar", "first", "last", "high", "low", "revision", "published")
BARS = f"bar struct<id:string,day:date>, first {_TICK}, last {_TICK}, high double, low double, revision long, published struct<open:double,high:double,low:double,close:double>"
VERSIONS = "id string, day date, revision long, landing int, open double, high double, low double, close double"


def bars_of(ticks: DataFrame) -> DataFrame:
    """``(bar, first, last, high, low)`` per symbol and UTC day of finite-priced ticks."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int")).alias("day")
    tick = F.struct("ts", "seq", "price")
    rows = ticks.filter(_is_finite(F.col("price")))
    return rows.groupBy(F.struct("id", day).alias("bar")).agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"), F.max("price").alias("high"), F.min("price").alias("low")
    )


def updated_bars(known: DataFrame, new: DataFrame) -> DataFrame:
    """``known`` bars with ``new`` ones merged in, and ``now``, their prices; ``changed`` where anything is new."""
    old = known.select("bar", *[F.col(c).alias(f"old_{c}") for c in ("first", "last", "high", "low")], "revision", "published")
    both = old.join(new, "bar", "full_outer")
    merged = both.select(
        "bar",
        F.least("old_first", "first").alias("first"),
        F.greatest("old_last", "last").alias("last"),
        F.greatest("old_high", "high").alias("high"),
        F.least("old_low", "low").alias("low"),
        F.coalesce("revision", F.lit(0)).cast("long").alias("revision"),
        "published",
        F.col("first").isNotNull().alias("changed"),
    )
    now = F.struct(F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"))
    return merged.withColumn("now", now)


def start_bar_feed(spark: SparkSession, cfg: StreamConfig, target: str):
    """Publish bars of the tick log ``cfg.source``, whose deliveries are folders named by their number, to ``target/bars``.

    Bad tick records go to ``target/quarantine``. Returns the running query.
    """
    table = KeyedTable(spark, f"{target}/state", "bar", list(COLUMNS), compact_every=STREAM_COMPACT_EVERY)
    table.create(spark.createDataFrame([], BARS))

    # The newest day before a micro-batch; a feed that starts again asks the table.
    newest_before: dict[int, date | None] = {}

    def step(log: DataFrame, batch_id: int) -> None:
        quarantine(tick_rejects(log).distinct(), f"{target}/quarantine", batch_id)
        new = bars_of(tick_records(log, on_error="drop", with_ts=True, dedupe=False)).persist()
        known = table.read(before=batch_id)
        if batch_id not in newest_before:
            newest_before[batch_id] = known.agg(F.max("bar.day")).first()[0]
        # Bars of other days are as published, or of no day at all.
        days = {newest_before[batch_id], *new.agg(F.collect_set("bar.day")).first()[0]} - {None}
        newest = max(days, default=None)
        bars = updated_bars(known.filter(F.col("bar.day").isin(days)), new).persist()
        due = (F.col("bar.day") < F.lit(newest).cast("date")) & ~F.col("now").eqNullSafe(F.col("published"))
        bars = bars.withColumn("due", due).withColumn("revision", F.col("revision") + F.col("due").cast("long"))
        landing = F.lit(log.agg(F.max("landing")).first()[0]).cast("int").alias("landing")
        write_once(bars.filter("due").select("bar.*", "revision", landing, *[f"now.{p}" for p in _PRICES]), f"{target}/bars/batch={batch_id}")
        saved = bars.withColumn("published", F.when(F.col("due"), F.col("now")).otherwise(F.col("published")))
        table.write_batch(saved.filter("changed or due"), batch_id)
        newest_before[batch_id + 1] = newest
        bars.unpersist()
        new.unpersist()

    log = read_log_stream(spark, cfg.source, cfg.source_format, cfg.source_options)
    landing = F.regexp_extract("_metadata.file_path", "/([0-9]+)/[^/]*$", 1).cast("int").alias("landing")
    return run_query(log.select("*", landing).writeStream.foreachBatch(each_batch(step)), cfg.beside(), "bars")


def published_bars(spark: SparkSession, target: str) -> DataFrame:
    """All versions published so far: ``(id, day, revision, landing, open, high, low, close)``."""
    rows = read_committed(spark, f"{target}/bars", "batch")
    return spark.createDataFrame([], VERSIONS) if rows is None else rows.drop("batch")
