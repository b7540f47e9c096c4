"""Runnable jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)``: the folder holds one Parquet dataset per
landed table (``tick_log.parquet``, ``moments_log.parquet``, ...). Jobs that
write (logs, tables, streaming sinks and checkpoints) do so in a fresh folder
under ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatica.operators import analytics, changelog, forecast, in_time, ingest, moments, quality, repair, serving
from volatica.operators.spread import task_count
from volatica.plans.publish import append_history, deliver, fill_gaps, log_messages, send_messages
from volatica.session import new_run_dir
from volatica.sources import logs
from volatica.sources.commit import write_once
from volatica.sources.keyed_table import KeyedTable
from volatica.sources.log_sink import input_fingerprint, read_written_log, write_log_batch
from volatica.sources.tables import read_table, stream_path, table_path
from volatica.streaming import bar_feed, event_time, live_chain, moments_stream, volatility_stream
from volatica.streaming.runner import StreamConfig

# Fixed clock of the published-record jobs, so that their output is reproducible.
RECORD_CLOCK = "2025-07-01T00:00:00Z"

# Message topics and the landed logs that were read from them.
TOPICS = {"coins": "tick_log", "coins-price-info": "moments_log", "coins-volatility": "volatility_log"}
COMPACTED_TOPICS = ("coins-price-info", "coins-volatility")


def _ticks(spark: SparkSession, root: str, **kw) -> DataFrame:
    return logs.tick_records(read_table(spark, root, "tick_log"), on_error="quarantine", **kw)


def _moments(spark: SparkSession, root: str, **kw) -> DataFrame:
    return logs.moments_records(read_table(spark, root, "moments_log"), on_error="quarantine", **kw)


def _volatility_rows(spark: SparkSession, root: str, **kw) -> DataFrame:
    return logs.volatility_records(read_table(spark, root, "volatility_log"), on_error="quarantine", **kw)


# Jobs that keep the newest record per key (max_by on seq) or count distinct
# symbols read the logs with dedupe=False: landed copies cannot change their
# result, so the full shuffle that removes copies is skipped.


def _stream_cfg(spark: SparkSession, root: str, table: str, run: str) -> StreamConfig:
    source = stream_path(spark, table_path(root, table))
    return StreamConfig(source=source, checkpoint=f"{run}/checkpoints", seq_per_key=False)


# ------------------------------------------------------------------ ingest


def symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct symbols listed in the landed coin catalog."""
    return ingest.symbol_universe(read_table(spark, root, "coin_listing"))


def daily_history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Daily USD history responses of every catalog symbol."""
    catalog = read_table(spark, root, "coin_listing")
    return ingest.daily_history_scan(read_table(spark, root, "price_history"), ingest.symbol_universe(catalog))


def close_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One tick per daily bar with a close, in list order."""
    return ingest.close_ticks(daily_history_scan(spark, root))


def ingest_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Batch ingest of catalog and USD histories into a new tick log; returns the written records."""
    run = new_run_dir(spark, "ingest_ticks")
    return _ingested(spark, root, f"{run}/tick_log").select("key", "history_id", "bar_index", "value", "seq")


def _ingested(spark: SparkSession, root: str, target: str, earlier: DataFrame | None = None) -> DataFrame:
    catalog, history = read_table(spark, root, "coin_listing"), read_table(spark, root, "price_history")
    return append_history(spark, target, catalog, history, earlier)


def ingest_append_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Append fetched histories to the landed tick log and bring every symbol's volatility up to date.

    The landed files stay as they are; the appended records lie beside them.
    """
    run = new_run_dir(spark, "ingest_append_refresh")
    log = read_table(spark, root, "tick_log")
    appended = _ingested(spark, root, f"{run}/tick_log", earlier=log)
    return moments.refreshed_volatility(
        logs.tick_records(log, on_error="quarantine"), logs.tick_records(appended, on_error="fail", dedupe=False)
    )


def log_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Append closes of the fetched histories to the tick log for the days on which it has no tick; returns them.

    The landed files stay as they are; the appended records lie beside them.
    """
    target = f"{new_run_dir(spark, 'log_backfill_job')}/tick_log"
    filled = fill_gaps(spark, target, read_table(spark, root, "tick_log"), daily_history_scan(spark, root))
    return filled.select("key", "ts", "value", "seq")


def history_volatility_batch(spark: SparkSession, root: str) -> DataFrame:
    """Catalog and USD histories to each symbol's volatility of daily closes, writing the tick log and the result."""
    run = new_run_dir(spark, "history_volatility_batch")
    ticks = logs.tick_records(_ingested(spark, root, f"{run}/tick_log"), on_error="fail", dedupe=False)
    written = write_once(moments.volatility(ticks), f"{run}/volatility")
    return spark.read.parquet(written).select("id", "n", "volatility")


def history_volatility_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """Volatility of daily closes per symbol and quote currency."""
    return ingest.history_volatility_by_currency(read_table(spark, root, "price_history"))


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """USD fetches and usable closes per catalog symbol, zeros included."""
    return ingest.catalog_coverage(read_table(spark, root, "coin_listing"), read_table(spark, root, "price_history"))


def refetch_close_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars fetched more than once whose closes disagree."""
    return ingest.refetch_close_conflicts(read_table(spark, root, "price_history"))


# ------------------------------------------------------------- log readers


def tick_log_read(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks of the tick log; bad records quarantined."""
    return _ticks(spark, root)


def tick_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Tick log records that are not ticks, with the reason."""
    return logs.tick_quarantine(read_table(spark, root, "tick_log"))


def moments_log_read(spark: SparkSession, root: str) -> DataFrame:
    """Readable moments snapshots of the moments changelog."""
    return _moments(spark, root)


def moments_log_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable moments changelog records, with the reason."""
    return logs.moments_quarantine(read_table(spark, root, "moments_log"))


def volatility_log_read(spark: SparkSession, root: str) -> DataFrame:
    """Readable volatility results of the volatility log."""
    return _volatility_rows(spark, root)


def log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, records, repeats, null keys and unreadable records of the three logs."""
    return quality.log_quality_report(
        {name: read_table(spark, root, name) for name in ("tick_log", "moments_log", "volatility_log")}
    )


# ------------------------------------------------------------- log writers


def tick_log_write(spark: SparkSession, root: str) -> DataFrame:
    """Republish the valid ticks of the tick log as a clean tick log keyed by symbol; returns the written records."""
    target = f"{new_run_dir(spark, 'tick_log_write')}/tick_log"
    log = read_table(spark, root, "tick_log")
    ticks = logs.tick_records(log, on_error="quarantine")
    write_log_batch(changelog.tick_changelog(ticks), target, input_fingerprint(log))
    return read_written_log(spark, target).select("key", "seq", "value")


def moments_log_write(spark: SparkSession, root: str) -> DataFrame:
    """Publish every per-tick moments update as a JSON changelog; returns the written records."""
    target = f"{new_run_dir(spark, 'moments_log_write')}/moments_log"
    log = read_table(spark, root, "tick_log")
    ticks = logs.tick_records(log, on_error="quarantine", dedupe=False)
    running = moments.running_moments(ticks)
    write_log_batch(running, target, input_fingerprint(log), by=("id", "n"), render=changelog.moments_changelog, tasks=task_count(ticks))
    return read_written_log(spark, target).select("key", "seq", "value")


def volatility_log_write(spark: SparkSession, root: str) -> DataFrame:
    """Publish each per-tick volatility result as JSON; returns the written records."""
    target = f"{new_run_dir(spark, 'volatility_log_write')}/volatility_log"
    log = read_table(spark, root, "tick_log")
    ticks = logs.tick_records(log, on_error="quarantine", dedupe=False)
    records = moments.volatility_record(moments.running_volatility(ticks), RECORD_CLOCK)
    write_log_batch(records, target, input_fingerprint(log), by=("id", "n"), render=changelog.volatility_changelog, tasks=task_count(ticks))
    return read_written_log(spark, target).select("key", "seq", "value")


def topic_replay(spark: SparkSession, root: str) -> DataFrame:
    """Send the three landed logs back to their topics, as files; returns the messages sent.

    Compacted topics take no message without a key; those records are set aside in a folder of their own.
    """
    run = new_run_dir(spark, "topic_replay")
    every = log_messages({topic: read_table(spark, root, log) for topic, log in TOPICS.items()})
    keyless = F.col("key").isNull() & F.col("topic").isin(*COMPACTED_TOPICS)
    write_once(every.filter(keyless), f"{run}/set_aside")
    send_messages(every.filter(~keyless), f"{run}/messages")
    return spark.read.parquet(f"{run}/messages").drop("attempt")


# ------------------------------------------------------ moments, volatility


def price_moments(spark: SparkSession, root: str) -> DataFrame:
    """Count, sum, sum of squares and m2 of each symbol's prices."""
    return moments.price_moments(_ticks(spark, root))


def running_moments(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's moments after every tick."""
    return moments.running_moments(_ticks(spark, root, dedupe=False))


def volatility(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's volatility over the tick log."""
    return moments.volatility(_ticks(spark, root))


def volatility_power_sums(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's volatility by S2 - S1^2/n on plain sums."""
    return moments.volatility_power_sums(_ticks(spark, root))


def running_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's volatility after every tick."""
    return moments.running_volatility(_ticks(spark, root, dedupe=False))


def volatility_record(spark: SparkSession, root: str) -> DataFrame:
    """Published result row per symbol, with a fixed clock."""
    return moments.volatility_record(volatility(spark, root), RECORD_CLOCK)


def daily_tick_moments(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's tick count and volatility per UTC day of the tick time."""
    return moments.daily_moments(_ticks(spark, root, with_ts=True))


def tick_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low and close of each symbol's ticks."""
    return analytics.daily_bars(_ticks(spark, root, with_ts=True))


def dominant_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Single ticks that make up more than half of their symbol's volatility, such as mistyped prices."""
    return analytics.dominant_ticks(_ticks(spark, root))


def daily_return_risk(spark: SparkSession, root: str) -> DataFrame:
    """Volatility of daily returns and market beta of each catalog symbol."""
    return analytics.daily_return_risk(daily_history_scan(spark, root))


def volatility_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog symbol's volatility of the next day, weighted by a decay fitted on all of them."""
    return forecast.volatility_forecast(analytics.daily_returns(daily_history_scan(spark, root)))


def sliding_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's volatility over the 30 days up to every tick."""
    return in_time.sliding_volatility(_ticks(spark, root, with_ts=True, dedupe=False))


def volatility_at_tick(spark: SparkSession, root: str) -> DataFrame:
    """The newest published volatility that was known at the time of each tick."""
    results = _volatility_rows(spark, root, with_ts=True, dedupe=False)
    return in_time.known_at_tick(_ticks(spark, root, with_ts=True, dedupe=False), results)


def price_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Set mistyped prices aside and refresh the serving table with the volatility of the others.

    Writes the ticks parted into ``mistyped=true`` and ``mistyped=false``, and the serving table.
    """
    run = new_run_dir(spark, "price_repair_job")
    repair.judged_ticks(_ticks(spark, root, dedupe=False)).write.partitionBy("mistyped").parquet(f"{run}/ticks")
    judged = spark.read.schema("id string, seq long, price double, mistyped boolean").parquet(f"{run}/ticks")
    written = spark.read.parquet(write_once(repair.repaired_volatility(judged), f"{run}/volatility"))
    updates = moments.volatility_record(written.filter("n > 0"), RECORD_CLOCK)
    rows = serving.upsert(read_table(spark, root, "serving_coins"), updates)
    KeyedTable(spark, f"{run}/serving", "id", serving.SERVING_COLUMNS).create(rows)
    return written.select("id", "n", "set_aside", "volatility")


def top_volatile_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most volatile symbols."""
    return analytics.top_volatile(volatility(spark, root), 100)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of each symbol's prices."""
    return analytics.approx_price_quantiles(_ticks(spark, root))


def approx_daily_symbol_count(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct symbols ticking per UTC day."""
    return analytics.approx_daily_symbol_count(_ticks(spark, root, with_ts=True, dedupe=False))


# --------------------------------------------------------------- changelog


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The moments changelog compacted to its newest record per key, payloads untouched."""
    log = read_table(spark, root, "moments_log").select("key", "seq", "value")
    return changelog.latest_by_key(log, key="key", version="seq")


def latest_moments(spark: SparkSession, root: str) -> DataFrame:
    """Newest readable moments snapshot per symbol."""
    return changelog.latest_moments(_moments(spark, root, dedupe=False))


def volatility_from_moments_log(spark: SparkSession, root: str) -> DataFrame:
    """Batch stage 2: volatility from each symbol's newest snapshot."""
    return changelog.volatility_from_snapshots(latest_moments(spark, root))


def stale_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Moments snapshots re-sent out of order."""
    return changelog.stale_snapshots(_moments(spark, root, dedupe=False))


def moments_state_merge(spark: SparkSession, root: str) -> DataFrame:
    """Add each symbol's ticks to its newest logged snapshot and write the merged state as a new base."""
    target = f"{new_run_dir(spark, 'moments_state_merge')}/moments_base"
    merged = moments.merge_moments(latest_moments(spark, root), _ticks(spark, root))
    written = write_once(merged, target)
    return spark.read.parquet(written).select("id", "n", "price_sum", "price_sum_sq", "volatility")


# ----------------------------------------------------------------- serving


def serving_scan(spark: SparkSession, root: str) -> DataFrame:
    """All current rows of the serving table."""
    return read_table(spark, root, "serving_coins").select("id", "created", "volatility")


def serving_key_count(spark: SparkSession, root: str) -> DataFrame:
    """Serving-table rows per probed key; absent keys give 0."""
    return serving.key_count(read_table(spark, root, "serving_coins"), read_table(spark, root, "count_probes"))


def serving_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with ticks but no serving row."""
    return serving.gaps(volatility(spark, root), read_table(spark, root, "serving_coins"))


def _write_serving(spark: SparkSession, job: str, rows: DataFrame) -> DataFrame:
    table = KeyedTable(spark, f"{new_run_dir(spark, job)}/serving", "id", serving.SERVING_COLUMNS).create(rows)
    return table.read()


def serving_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the newest published volatility per key into the serving table; returns the new state."""
    updates = serving.newest_updates(_volatility_rows(spark, root, dedupe=False))
    return _write_serving(spark, "serving_upsert", serving.upsert(read_table(spark, root, "serving_coins"), updates))


def serving_refresh_batch(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every symbol's volatility from the tick log and upsert it; returns the new state."""
    updates = volatility_record(spark, root)
    return _write_serving(
        spark, "serving_refresh_batch", serving.upsert(read_table(spark, root, "serving_coins"), updates)
    )


def serving_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Per serving row, its symbol's newest tick time and the ticks timed after the row was written."""
    return serving.staleness(read_table(spark, root, "serving_coins"), _ticks(spark, root, with_ts=True))


def serving_mirror_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids where the serving table and the mirror built from the volatility log disagree."""
    mirror = serving.mirror_rows(_volatility_rows(spark, root, dedupe=False))
    return serving.mirror_diff(read_table(spark, root, "serving_coins"), mirror)


# --------------------------------------------------------------- streaming


def moments_job(spark: SparkSession, root: str) -> DataFrame:
    """Streaming stage 1 over the tick log; returns each symbol's final moments and last payload."""
    run = new_run_dir(spark, "moments_job")
    return moments_stream.moments_job(spark, _stream_cfg(spark, root, "tick_log", run), run)


def volatility_job(spark: SparkSession, root: str) -> DataFrame:
    """Streaming stage 2 over the moments log into the serving table; returns the serving table."""
    run = new_run_dir(spark, "volatility_job")
    cfg = _stream_cfg(spark, root, "moments_log", run)
    return volatility_stream.volatility_job(spark, cfg, run, read_table(spark, root, "serving_coins"))


def end_to_end_stream(spark: SparkSession, root: str) -> DataFrame:
    """Tick log to serving table in one streaming job; returns the serving table."""
    run = new_run_dir(spark, "end_to_end_stream")
    cfg = _stream_cfg(spark, root, "tick_log", run)
    return volatility_stream.end_to_end_stream(spark, cfg, run, read_table(spark, root, "serving_coins"))


def _landings_cfg(run: str) -> StreamConfig:
    """A stream on the landings delivered to ``run/ticks``, one micro-batch for each."""
    return StreamConfig(
        source=f"{run}/ticks/*",
        checkpoint=f"{run}/checkpoints",
        source_options={"maxFilesPerTrigger": str(2**31 - 1)},  # a landing is never cut
        trigger={"processingTime": "0 seconds"},
        seq_per_key=False,
    )


def bar_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish daily bars while the landings of a tick log arrive, and corrected bars when late ticks change them.

    Returns every published version.
    """
    run = new_run_dir(spark, "bar_feed_job")
    feed = bar_feed.start_bar_feed(spark, _landings_cfg(run), run)
    try:
        for _ in deliver(read_table(spark, root, "tick_landings"), f"{run}/ticks"):
            feed.processAllAvailable()
    finally:
        feed.stop()
    return bar_feed.published_bars(spark, run)


def live_chain_job(spark: SparkSession, root: str) -> DataFrame:
    """Both stages and the mirror running together while the landings of a tick log arrive, a micro-batch for each.

    Returns every published result with the moments behind it.
    """
    run = new_run_dir(spark, "live_chain_job")
    cfg = _landings_cfg(run)
    programs = live_chain.start_live_chain(spark, cfg, run, read_table(spark, root, "serving_coins"))
    try:
        for _ in deliver(read_table(spark, root, "tick_landings"), f"{run}/ticks"):
            programs[0].processAllAvailable()
    finally:
        live_chain.finish(programs)
    return live_chain.live_results(spark, run)


def serving_mirror(spark: SparkSession, root: str) -> DataFrame:
    """Stream the volatility log into a mirror table keyed by payload id; returns the mirror."""
    run = new_run_dir(spark, "serving_mirror")
    return volatility_stream.serving_mirror(spark, _stream_cfg(spark, root, "volatility_log", run), f"{run}/mirror")


def stream_moments(spark: SparkSession, root: str) -> DataFrame:
    """Live moments table of the tick log stream; returns the final table."""
    run = new_run_dir(spark, "stream_moments")
    return moments_stream.stream_moments(spark, _stream_cfg(spark, root, "tick_log", run), f"{run}/moments").read()


def stream_running_moments(spark: SparkSession, root: str) -> DataFrame:
    """One moments row per tick from the tick log stream."""
    run = new_run_dir(spark, "stream_running_moments")
    return moments_stream.stream_running_moments(spark, _stream_cfg(spark, root, "tick_log", run), f"{run}/running")


def stream_running_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's volatility after every tick from the tick log stream."""
    run = new_run_dir(spark, "stream_running_volatility")
    return moments_stream.stream_running_volatility(spark, _stream_cfg(spark, root, "tick_log", run), f"{run}/running")


def stream_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Live volatility table from the moments changelog stream."""
    run = new_run_dir(spark, "stream_volatility")
    cfg = _stream_cfg(spark, root, "moments_log", run)
    table = volatility_stream.stream_volatility(spark, cfg, f"{run}/volatility")
    return table.read().select("id", "n", "volatility", "created")


def stream_moments_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Moments changelog published per micro-batch from the tick log stream."""
    run = new_run_dir(spark, "stream_moments_changelog")
    cfg = _stream_cfg(spark, root, "tick_log", run)
    published = moments_stream.stream_moments_changelog(spark, cfg, f"{run}/changelog")
    return published.select("key", "seq", "value", "batch")


def stream_event_time_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol volatility in daily event-time windows, late ticks dropped."""
    run = new_run_dir(spark, "stream_event_time_volatility")
    cfg = _stream_cfg(spark, root, "tick_log", run)
    return event_time.stream_event_time_volatility(spark, cfg, f"{run}/daily")


