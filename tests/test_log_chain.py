"""Published logs read by the next job, whole payloads, and streams of many micro-batches."""

import datetime
import math

import pytest
from tests.helpers import T0, log_df

from volatica import schemas
from volatica.operators import analytics, ingest
from volatica.session import new_run_dir
from volatica.sources import logs
from volatica.sources.log_sink import write_log_batch

SNAPSHOT = '{{"count":{0},"sum":{1},"sumOfSquares":{2}}}'


def test_prices_end_where_the_text_ends(spark):
    # Line separators after a price, made up for the test.
    log = log_df(spark, [(1, "A", "12.5"), (2, "A", "12.5 "), (3, "A", "12.5\u0085"), (4, "A", "12.5\n")])
    assert sorted(r["seq"] for r in logs.tick_records(log, "drop").collect()) == [1, 4]
    assert sorted(r["seq"] for r in logs.tick_quarantine(log).collect()) == [2, 3]


def test_text_after_a_json_object_makes_a_record_bad(spark):
    good = SNAPSHOT.format(2, 3.0, 5.0)
    values = [good, f" {good} ", f"{good} xyz", good + good, good + ",", good + "}", f"{good}],[1"]
    log = log_df(spark, [(i, "A", v) for i, v in enumerate(values)])
    assert sorted(r["seq"] for r in logs.moments_records(log, "drop").collect()) == [0, 1]
    assert sorted(r["seq"] for r in logs.moments_quarantine(log).collect()) == [2, 3, 4, 5, 6]


def test_log_files_in_name_order_hold_each_key_in_seq_order(spark):
    rows = spark.range(4000).selectExpr("concat('K', id % 3) as key", "id as seq", "'1.0' as value").repartition(7)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        folder = write_log_batch(rows, f"{new_run_dir(spark, 'test-order')}/log", 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    found = spark.read.parquet(folder).selectExpr("_metadata.file_name as file", "key", "seq").collect()
    assert len({r["file"] for r in found}) >= 4
    spans = {}
    for r in found:
        low, high = spans.get((r["key"], r["file"]), (r["seq"], r["seq"]))
        spans[r["key"], r["file"]] = min(low, r["seq"]), max(high, r["seq"])
    for key in ("K0", "K1", "K2"):
        own = [spans[k] for k in sorted(spans) if k[0] == key]
        assert all(a[1] < b[0] for a, b in zip(own, own[1:], strict=False))


def test_any_history_id_is_ingested(spark):
    t = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    bar = (t, None, None, None, 1.5, None, None)
    catalog = spark.createDataFrame([(1, t, {"A": "a"})], schemas.COIN_LISTING)
    history = spark.createDataFrame([(i, "A", "USD", t, "Success", [bar, bar]) for i in (-5, 7, 2**60)], schemas.PRICE_HISTORY)
    found = sorted((r["history_id"], r["bar_index"], r["seq"]) for r in ingest.ingest_ticks(catalog, history).collect())
    assert found == [(-5, 0, 0), (-5, 1, 1), (7, 0, 2), (7, 1, 3), (2**60, 0, 4), (2**60, 1, 5)]


def test_reports_on_ticks_and_returns(spark):
    hour = datetime.timedelta(hours=1)
    ticks = [("A", 1, 5.0, T0 + 3 * hour), ("A", 2, 1.0, T0), ("A", 3, 9.0, T0 + hour), ("A", 4, math.inf, T0), ("A", 5, 2.0, T0 + 30 * hour)]
    bars = analytics.daily_bars(spark.createDataFrame(ticks, "id string, seq long, price double, ts timestamp")).collect()
    assert sorted(tuple(r)[2:] for r in bars) == [(1.0, 9.0, 1.0, 5.0, 3), (2.0, 2.0, 2.0, 2.0, 1)]
    prices = [1.0, 1.1, 0.9, 100.0]
    one = analytics.dominant_ticks(spark.createDataFrame([("A", i, p) for i, p in enumerate(prices)], "id string, seq long, price double")).collect()
    assert [(r["seq"], r["n"]) for r in one] == [(3, 4)] and one[0]["share"] > 0.99
    day = lambda i, close: (T0 + i * 24 * hour, close)
    scan = [(1, "A", T0, [day(0, 1.0), day(1, 2.0), day(2, 1.0), day(4, 9.0)]), (2, "B", T0, [day(0, 3.0), day(1, 3.0), day(2, 3.0)])]
    kind = "history_id long, id string, fetched_at timestamp, bars array<struct<time timestamp, close double>>"
    risk = {r["id"]: r for r in analytics.daily_return_risk(spark.createDataFrame(scan, kind)).collect()}
    assert risk["A"]["n"] == 2 and risk["A"]["return_volatility"] == pytest.approx(math.log(2) * math.sqrt(2))
    assert risk["A"]["market_beta"] == pytest.approx(2.0) and risk["B"]["market_beta"] == pytest.approx(0.0)
