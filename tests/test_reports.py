"""Approximate reports and open-ended streams against brute-force answers."""

import bisect
import datetime
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from volatica.plans import jobs
from volatica.sources import logs
from volatica.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_are_prices_of_the_right_rank(spark, tables_dir, folder):
    root = tables_dir(folder)
    prices = defaultdict(list)
    for r in jobs.tick_log_read(spark, root).collect():
        if not math.isnan(r["price"]):
            prices[r["id"]].append(r["price"])
    got = {r["id"]: r for r in jobs.approx_price_quantiles(spark, root).collect()}
    assert got.keys() == prices.keys()
    for key, xs in prices.items():
        xs.sort()
        n = len(xs)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            v = got[key][col]
            lo, hi = bisect.bisect_left(xs, v) + 1, bisect.bisect_right(xs, v)
            assert lo <= hi, f"{key} {col}={v} is not one of its prices"
            # Some rank that the value holds lies within 0.01 n of q n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (key, col, v, lo, hi, n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_daily_symbols_within_five_percent(spark, tables_dir, folder):
    root = tables_dir(folder)
    ticks = logs.tick_records(read_table(spark, root, "tick_log"), "drop", with_ts=True)
    seen = defaultdict(set)
    for r in ticks.select("id", F.unix_micros("ts").alias("us")).collect():
        seen[datetime.date(1970, 1, 1) + datetime.timedelta(days=r["us"] // 86_400_000_000)].add(r["id"])
    exact = {day: len(ids) for day, ids in seen.items()}
    got = {r["day"]: r["symbols"] for r in jobs.approx_daily_symbol_count(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_event_time_windows_that_closed_equal_daily_moments(spark, tables_dir, folder):
    root = tables_dir(folder)
    got = {(r["id"], r["day"]): (r["n"], r["volatility"]) for r in jobs.stream_event_time_volatility(spark, root).collect()}
    daily = {(r["id"], r["day"]): (r["n"], r["volatility"]) for r in jobs.daily_tick_moments(spark, root).collect()}
    assert got and set(got) <= set(daily)
    for k, (n, v) in got.items():
        assert n == daily[k][0]
        if math.isnan(v):
            assert math.isnan(daily[k][1])
        else:
            assert v == pytest.approx(daily[k][1], rel=1e-9, abs=1e-9)
    # Only the last days, newer than the watermark, may still be open.
    last_day = max(d for _, d in daily)
    assert all((last_day - d).days <= 2 for (_, d) in set(daily) - set(got))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_moments_changelog_ends_at_final_moments(spark, tables_dir, folder):
    root = tables_dir(folder)
    published = jobs.stream_moments_changelog(spark, root)
    final = {r["id"]: r["n"] for r in jobs.price_moments(spark, root).collect()}
    last = {r["key"]: r["seq"] for r in published.groupBy("key").agg(F.max("seq").alias("seq")).collect()}
    assert last == final
    per_batch = published.groupBy("batch", "key").count().filter("count > 1").count()
    assert per_batch == 0
