"""Serving table upserts, key counts, mirror and the catalog/history ingest."""

import datetime

import pytest

from volatica import schemas
from volatica.operators import ingest
from volatica.session import new_run_dir
from volatica.sources.log_sink import max_seq, write_log_batch


def rows(df):
    return {r["id"]: (r["created"], r["volatility"]) for r in df.collect()}


def _bars(*closes):
    t = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    return [(t + datetime.timedelta(days=i), None, None, None, c, None, None) for i, c in enumerate(closes)]


def test_catalog_and_history_to_ticks(spark):
    now = datetime.datetime(2025, 2, 1, tzinfo=datetime.timezone.utc)
    catalog = spark.createDataFrame(
        [(1, now, {"A": "a", "B": "b"}), (2, now, {"B": None, "C": "c"}), (3, now, None), (4, now, {})], schemas.COIN_LISTING
    )
    history = spark.createDataFrame(
        [
            (10, "A", "USD", now, "Success", _bars(0.0, 2.0, None, 2.0)),
            (11, "A", "EUR", now, "Success", _bars(9.0)),
            (12, "B", "USD", now, "Success", []),
            (13, "Z", "USD", now, "Success", _bars(7.0)),
            (14, "A", "usd", now, "Success", _bars(1.0)),
            (15, "B", "USD", now, "Error", None),
            (16, "A", "USD", now, "Success", _bars(5.0e-4)),
        ],
        schemas.PRICE_HISTORY,
    )
    assert sorted(r["id"] for r in ingest.symbol_universe(catalog).collect()) == ["A", "B", "C"]
    ticks = ingest.ingest_ticks(catalog, history).collect()
    got = sorted((r["history_id"], r["bar_index"], r["key"], r["value"]) for r in ticks)
    assert got == [(10, 0, "A", "0.0"), (10, 1, "A", "2.0"), (10, 3, "A", "2.0"), (16, 0, "A", "5.0E-4")]
    seqs = {(r["history_id"], r["bar_index"]): r["seq"] for r in ticks}
    assert seqs[(10, 0)] < seqs[(10, 1)] < seqs[(10, 3)] and len(set(seqs.values())) == 4
    coverage = {r["id"]: (r["usd_fetches"], r["usd_closes"]) for r in ingest.catalog_coverage(catalog, history).collect()}
    assert coverage == {"A": (2, 4), "B": (2, 0), "C": (0, 0)}

    target = f"{new_run_dir(spark, 'test-ingest')}/tick_log"
    write_log_batch(ingest.ingest_ticks(catalog, history), target, "first")
    write_log_batch(ingest.ingest_ticks(catalog, history), target, "first")  # the same input again adds nothing
    assert spark.read.parquet(target).count() == 4
    first_top = max_seq(spark, target)
    write_log_batch(ingest.ingest_ticks(catalog, history, seq_base=first_top + 1), target, "second")
    written = spark.read.parquet(target)
    assert written.count() == 8
    assert written.filter(f"seq > {first_top}").count() == 4
    assert max_seq(spark, target, exclude_batch="second") == first_top
