"""Typed readers of the three landed logs: ticks, moments snapshots, volatility results.

A log row is ``(seq, log_partition, key, value, ts)``. Rows that share a ``seq``
are the same record landed twice and count once. Each reader validates the
payload and handles bad records by mode:

* ``'fail'`` -- the job fails on the first bad record (``raise_error``);
* ``'quarantine'`` / ``'drop'`` -- bad records are left out; the matching
  ``*_quarantine`` function returns them with a reason.

Validation and parsing are row-local and run before any shuffle, so only
typed, valid rows cross the network. De-duplication is a separate step so that
callers can place it on the partitioning they need anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volatica.functions.parsing import (
    is_price_text,
    moments_fields,
    price_of_valid_text,
    volatility_fields,
    with_json_doc,
)

MODES = ("fail", "quarantine", "drop")


def _dedupe(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per record. Copies are identical, so any aggregate of a value works;
    ``max`` keeps the de-duplication a hash aggregate with partial pre-aggregation."""
    cols = df.columns
    out = df.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values])
    return out.select(*cols)


def _check_mode(on_error: str) -> None:
    if on_error not in MODES:
        raise ValueError(f"on_error must be one of {MODES}, got {on_error!r}")


def _guard(ok: Column, reason: Column, on_error: str, log_name: str) -> Column:
    """Filter condition that keeps good rows and, in 'fail' mode, raises on a bad one."""
    if on_error == "fail":
        return F.when(ok, F.lit(True)).otherwise(
            F.raise_error(
                F.concat(F.lit(f"bad {log_name} record at seq "), F.col("seq").cast("string"), F.lit(": "), reason)
            )
        )
    return ok


# ---------------------------------------------------------------- tick log


def _tick_reason(log: DataFrame) -> Column:
    return F.when(F.col("key").isNull(), F.lit("null_key")).when(
        ~F.coalesce(is_price_text(F.col("value")), F.lit(False)), F.lit("bad_price")
    )


def tick_records(log: DataFrame, on_error: str = "fail", with_ts: bool = False, dedupe: bool = True) -> DataFrame:
    """Valid ticks ``(id, seq, price[, ts])`` of a tick log, one row per record.

    ``price`` is the nearest double to the text, keeping NaN, infinities and
    -0.0. With ``dedupe=False`` copies of a record are kept so that the caller
    can remove them on a partitioning it needs anyway.
    """
    _check_mode(on_error)
    ok = F.col("key").isNotNull() & F.coalesce(is_price_text(F.col("value")), F.lit(False))
    # Rows past the filter are valid, so the projection only casts the text.
    cols = [F.col("key").alias("id"), F.col("seq"), price_of_valid_text(F.col("value")).alias("price")]
    if with_ts:
        cols.append(F.col("ts"))
    out = log.filter(F.col("seq").isNotNull()).filter(_guard(ok, _tick_reason(log), on_error, "tick")).select(*cols)
    if not dedupe:
        return out
    return _dedupe(out, ["seq", "id"], ["price", "ts"] if with_ts else ["price"])


def tick_rejects(log: DataFrame) -> DataFrame:
    """Rows of a tick log that are not ticks, copies kept: ``(seq, key, value, reason)``."""
    return log.select("seq", "key", "value", _tick_reason(log).alias("reason")).filter(F.col("reason").isNotNull())


def tick_quarantine(log: DataFrame) -> DataFrame:
    """Tick log records that are not ticks: ``(seq, key, value, reason)``, one row per record.

    ``reason`` is ``'null_key'`` or ``'bad_price'``.
    """
    return tick_rejects(log).distinct()


# ------------------------------------------------------------- moments log


def _moments_parsed(log: DataFrame) -> DataFrame:
    docs = with_json_doc(log.select("seq", "key", "value", "ts"))
    return docs.select("seq", "key", "value", "ts", moments_fields(F.col("_doc")).alias("_m"))


def _moments_reason() -> Column:
    return F.when(F.col("key").isNull(), F.lit("null_key")).when(~F.col("_m.ok"), F.lit("bad_payload"))


def moments_records(log: DataFrame, on_error: str = "fail", dedupe: bool = True) -> DataFrame:
    """Valid moments snapshots ``(id, seq, n, price_sum, price_sum_sq, m2)``, one row per record.

    ``m2`` is null: a snapshot carries only the count and the two sums.
    """
    _check_mode(on_error)
    parsed = _moments_parsed(log)
    ok = F.col("key").isNotNull() & F.col("_m.ok")
    out = parsed.filter(F.col("seq").isNotNull()).filter(_guard(ok, _moments_reason(), on_error, "moments")).select(
        F.col("key").alias("id"),
        "seq",
        F.col("_m.n").alias("n"),
        F.col("_m.price_sum").alias("price_sum"),
        F.col("_m.price_sum_sq").alias("price_sum_sq"),
        F.lit(None).cast("double").alias("m2"),
    )
    return _dedupe(out, ["seq", "id"], ["n", "price_sum", "price_sum_sq", "m2"]) if dedupe else out


def moments_rejects(log: DataFrame) -> DataFrame:
    """Rows of a moments log that cannot be read, copies kept: ``(seq, key, value, reason)``."""
    return (
        _moments_parsed(log)
        .select("seq", "key", "value", _moments_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def moments_quarantine(log: DataFrame) -> DataFrame:
    """Moments log records that cannot be read: ``(seq, key, value, reason)``.

    ``reason`` is ``'null_key'`` or ``'bad_payload'``.
    """
    return moments_rejects(log).distinct()


# ---------------------------------------------------------- volatility log


def _volatility_parsed(log: DataFrame) -> DataFrame:
    docs = with_json_doc(log.select("seq", "key", "value", "ts"))
    return docs.select("seq", "key", "value", "ts", volatility_fields(F.col("_doc")).alias("_v"))


def volatility_records(log: DataFrame, on_error: str = "fail", with_ts: bool = False, dedupe: bool = True) -> DataFrame:
    """Valid volatility results ``(seq, key, id, volatility, created[, ts])``, one row per record.

    ``key`` may be null or differ from the payload's ``id``; neither makes a record bad.
    """
    _check_mode(on_error)
    parsed = _volatility_parsed(log)
    out = parsed.filter(F.col("seq").isNotNull()).filter(
        _guard(F.col("_v.ok"), F.lit("bad_payload"), on_error, "volatility")
    ).select(
        "seq",
        "key",
        F.col("_v.id").alias("id"),
        F.col("_v.volatility").alias("volatility"),
        F.col("_v.created").alias("created"),
        *(["ts"] if with_ts else []),
    )
    return _dedupe(out, ["seq", "key", "id", "created"], ["volatility", *(["ts"] if with_ts else [])]) if dedupe else out


def volatility_rejects(log: DataFrame) -> DataFrame:
    """Rows of a volatility log that cannot be read, copies kept: ``(seq, key, value, reason)``."""
    return (
        _volatility_parsed(log)
        .filter(~F.col("_v.ok"))
        .select("seq", "key", "value", F.lit("bad_payload").alias("reason"))
    )


def volatility_quarantine(log: DataFrame) -> DataFrame:
    """Volatility log records that cannot be read: ``(seq, key, value, reason='bad_payload')``."""
    return volatility_rejects(log).distinct()
