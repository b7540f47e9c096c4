"""Per-symbol volatility in daily event-time windows of the tick stream.

Unlike the running aggregates, which count every arrival however late, this
job bounds its state with a watermark on the tick time ``ts``: a day's window
is finalised and emitted once the watermark passes its end, and ticks that
arrive after that are dropped. Landed copies are removed within the same
watermark, so de-duplication state is bounded too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatica.sources.logs import tick_records
from volatica.sources.tables import read_log_stream
from volatica.streaming.runner import StreamConfig, run_query

DAILY_SCHEMA = "id string, day date, n long, volatility double"


def daily_window_volatility(ticks_ts: DataFrame, lateness: str = "2 days") -> DataFrame:
    """``(id, day, n, volatility)`` per symbol and UTC day of ``ts``, for append mode."""
    p = F.col("price")
    windowed = (
        ticks_ts.withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
        .groupBy(F.window("ts", "1 day").alias("w"), F.col("id"))
        .agg(F.count(p).alias("n"), F.regr_sxx(p, p).alias("volatility"))
    )
    day = F.date_from_unix_date((F.unix_micros(F.col("w.start")) / F.lit(86_400_000_000)).cast("int"))
    return windowed.select("id", day.alias("day"), "n", "volatility")


def stream_event_time_volatility(
    spark: SparkSession, cfg: StreamConfig, output_path: str, lateness: str = "2 days"
) -> DataFrame:
    """Append finalised daily windows to Parquet at ``output_path``; returns the written rows."""
    log = read_log_stream(spark, cfg.source, cfg.source_format, cfg.source_options)
    ticks = tick_records(log, on_error="drop", with_ts=True, dedupe=False)
    rows = daily_window_volatility(ticks, lateness)
    run_query(rows.writeStream.outputMode("append").format("parquet").option("path", output_path), cfg, "daily")
    return spark.read.schema(DAILY_SCHEMA).parquet(output_path)
