"""Data-quality counts of the landed logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volatica.functions.parsing import is_price_text, moments_fields, volatility_fields, with_json_doc


def _with_ok(log: DataFrame, log_name: str) -> DataFrame:
    """``(seq, key, _ok)``: whether the log's reader accepts each row."""
    if log_name == "tick_log":
        ok = F.col("key").isNotNull() & F.coalesce(is_price_text(F.col("value")), F.lit(False))
        return log.select("seq", "key", ok.alias("_ok"))
    docs = with_json_doc(log.select("seq", "key", "value"))
    if log_name == "moments_log":
        return docs.select("seq", "key", (F.col("key").isNotNull() & moments_fields(F.col("_doc"))["ok"]).alias("_ok"))
    if log_name == "volatility_log":
        return docs.select("seq", "key", volatility_fields(F.col("_doc"))["ok"].alias("_ok"))
    raise ValueError(f"unknown log {log_name!r}")


def log_quality(log: DataFrame, log_name: str) -> DataFrame:
    """``(log, rows, records, repeated_rows, null_keys, bad_records)`` of one log.

    Records are distinct ``seq`` values. Validation runs per row before the
    shuffle; each record then carries two flags into the de-duplication.
    """
    flagged = _with_ok(log, log_name).select(
        "seq", F.col("key").isNull().alias("_null_key"), (~F.col("_ok")).alias("_bad")
    )
    records = flagged.groupBy("seq").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("_null_key").alias("_null_key"), F.max("_bad").alias("_bad")
    )
    return records.agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.sum(F.col("_null_key").cast("long")).alias("null_keys"),
        F.sum(F.col("_bad").cast("long")).alias("bad_records"),
    ).select(
        F.lit(log_name).alias("log"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.col("records"),
        (F.coalesce("rows", F.lit(0)) - F.col("records")).cast("long").alias("repeated_rows"),
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce("bad_records", F.lit(0)).cast("long").alias("bad_records"),
    )


def log_quality_report(logs: dict[str, DataFrame]) -> DataFrame:
    """One quality row per named log (``tick_log``, ``moments_log``, ``volatility_log``)."""
    return reduce(DataFrame.unionByName, [log_quality(df, name) for name, df in logs.items()])
