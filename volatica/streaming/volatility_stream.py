"""Streaming stage 2 and the serving tables.

* ``stream_volatility`` -- live volatility table from the moments changelog:
  per symbol the snapshot with the highest ``seq`` wins (snapshots are never
  added together), then ``S2 - S1^2/n``.
* ``volatility_job`` -- stage 2 as run in production: also publishes the
  volatility log and upserts the serving table.
* ``serving_mirror`` -- copies the volatility log into a second table keyed
  by the payload id; the keyed table resolves by ``seq``.
* ``end_to_end_stream`` -- tick log to serving table in one query.

All but the first read their log once and set bad records aside in the same pass. Sinks write one folder per
micro-batch once; a replayed batch that finds its folder written adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volatica import schemas
from volatica.functions.stats import power_sum_volatility
from volatica.operators.changelog import latest_by_key, volatility_changelog
from volatica.operators.serving import SERVING_COLUMNS, as_serving_rows
from volatica.sources.keyed_table import STREAM_COMPACT_EVERY, KeyedTable
from volatica.sources.log_sink import write_log_batch
from volatica.sources.logs import moments_records, moments_rejects, tick_rejects, volatility_records, volatility_rejects
from volatica.sources.tables import read_log_stream
from volatica.streaming.moments_stream import moments_table, quarantine, run_log, updated_moments
from volatica.streaming.runner import StreamConfig, each_batch, run_query

VOLATILITY_COLUMNS = ["id", "n", "volatility", "created", "seq"]


def _snapshot_stream(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    log = read_log_stream(spark, cfg.source, cfg.source_format, cfg.source_options)
    return moments_records(log, on_error="drop", dedupe=False)


def live_volatility(snapshots: DataFrame) -> DataFrame:
    """Per symbol the newest snapshot's volatility, for update mode: ``(id, seq, n, volatility, created)``.

    ``max_by`` keeps one candidate per symbol, so landed copies need no
    de-duplication state.
    """
    newest = snapshots.groupBy("id").agg(
        F.max_by(F.struct("seq", "n", "price_sum", "price_sum_sq"), F.col("seq")).alias("_s")
    )
    return newest.select(
        "id",
        F.col("_s.seq").alias("seq"),
        F.col("_s.n").alias("n"),
        power_sum_volatility(F.col("_s.n"), F.col("_s.price_sum"), F.col("_s.price_sum_sq")).alias("volatility"),
        _now(),
    )


def stream_volatility(spark: SparkSession, cfg: StreamConfig, table_path: str) -> KeyedTable:
    """Run the live volatility table into a keyed table ``(id, n, volatility, created)`` versioned by ``seq``."""
    empty = spark.createDataFrame([], "id string, n long, volatility double, created string, seq long")
    table = KeyedTable(
        spark, table_path, "id", VOLATILITY_COLUMNS, version="seq", compact_every=STREAM_COMPACT_EVERY
    ).create(empty)
    vol = live_volatility(_snapshot_stream(spark, cfg))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    run_query(vol.writeStream.outputMode("update").foreachBatch(each_batch(upsert)), cfg, "volatility")
    return table


def serving_table(spark: SparkSession, path: str, base: DataFrame, version: str | None = None) -> KeyedTable:
    """The serving table at ``path``, created from ``base`` on first use."""
    return KeyedTable(
        spark, path, "id", SERVING_COLUMNS, version=version, compact_every=STREAM_COMPACT_EVERY
    ).create(as_serving_rows(base))


def _now() -> Column:
    """Processing time as epoch-millisecond text."""
    return F.unix_millis(F.current_timestamp()).cast("string").alias("created")


def volatility_job(spark: SparkSession, cfg: StreamConfig, target: str, serving_base: DataFrame) -> DataFrame:
    """Stage 2: quarantine bad snapshots, publish the volatility log, upsert the serving table.

    A micro-batch publishes the newest snapshot of each of its symbols, unless a newer one was published before.
    Writes ``target/quarantine``, ``target/volatility_log``, ``target/newest`` and ``target/serving``.
    Returns the serving table ``(id, created, volatility)``.
    """
    serving = serving_table(spark, f"{target}/serving", serving_base, version="seq")
    newest = KeyedTable(spark, f"{target}/newest", "id", ["id", "seq"], version="seq", compact_every=STREAM_COMPACT_EVERY)
    newest.create(spark.createDataFrame([], "id string, seq long"))

    def step(records: DataFrame, batch_id: int) -> None:
        quarantine(moments_rejects(records), f"{target}/quarantine", batch_id)
        published = newest.read(before=batch_id).withColumnRenamed("seq", "last")
        rows = latest_by_key(moments_records(records, on_error="drop", dedupe=False), key="id", version="seq")
        rows = rows.join(published, "id", "left").filter("last is null or seq > last")
        volatility = power_sum_volatility(F.col("n"), F.col("price_sum"), F.col("price_sum_sq")).alias("volatility")
        rows = rows.select("id", "seq", volatility, _now()).persist()
        write_log_batch(volatility_changelog(rows, seq="seq"), f"{target}/volatility_log", batch_id, cfg.topics)
        serving.write_batch(rows.withColumn("volatility", F.col("volatility").cast("float")), batch_id)
        newest.write_batch(rows, batch_id)
        rows.unpersist()

    run_log(spark, cfg.child("volatility"), "volatility", step)
    return serving.read()


def serving_mirror(spark: SparkSession, cfg: StreamConfig, table_path: str) -> DataFrame:
    """Copy valid volatility records into a mirror table keyed by payload id; highest ``seq`` wins.

    Unreadable records go to ``<table_path>_quarantine``. Returns the mirror
    ``(id, created, volatility)``.
    """
    mirror = serving_table(spark, table_path, spark.createDataFrame([], schemas.SERVING), version="seq")

    def step(records: DataFrame, batch_id: int) -> None:
        quarantine(volatility_rejects(records), f"{table_path}_quarantine", batch_id)
        results = volatility_records(records, on_error="drop", dedupe=False)
        rows = results.select("id", "created", F.col("volatility").cast("float").alias("volatility"), "seq")
        mirror.write_batch(latest_by_key(rows, key="id", version="seq"), batch_id)

    run_log(spark, cfg.child("mirror"), "mirror", step)
    return mirror.read()


def end_to_end_stream(spark: SparkSession, cfg: StreamConfig, target: str, serving_base: DataFrame) -> DataFrame:
    """Tick log to serving table: quarantine bad ticks, continue each symbol's moments, upsert each micro-batch.

    Writes ``target/quarantine``, ``target/moments`` and ``target/serving``; returns the serving table.
    """
    serving = serving_table(spark, f"{target}/serving", serving_base)
    table = moments_table(spark, f"{target}/moments")

    def step(records: DataFrame, batch_id: int) -> None:
        quarantine(tick_rejects(records), f"{target}/quarantine", batch_id)
        moments = updated_moments(records, table, batch_id).persist()
        serving.write_batch(as_serving_rows(moments.select("id", F.col("m2").alias("volatility"), _now())), batch_id)
        table.write_batch(moments, batch_id)
        moments.unpersist()

    run_log(spark, cfg.child("serving"), "serving", step)
    return serving.read()
