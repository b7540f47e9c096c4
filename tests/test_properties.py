"""Laws of volatility and running moments against a brute-force computation."""

import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import log_df
from volatica.operators import moments
from volatica.sources.logs import tick_records

prices = st.lists(st.floats(min_value=1e-6, max_value=1e5, allow_nan=False), min_size=1, max_size=40)


def brute_running(rows):
    """Per key, state after each tick in seq order, by exact two-pass sums."""
    out = {}
    by_key = {}
    for seq, key, p in sorted(rows):
        by_key.setdefault(key, []).append(p)
        xs = np.array(by_key[key])
        out[seq] = (len(xs), xs.sum(), (xs * xs).sum(), ((xs - xs.mean()) ** 2).sum())
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=prices, shift=st.floats(min_value=-1e3, max_value=1e3), k=st.floats(min_value=0.01, max_value=100))
def test_volatility_laws(spark, xs, shift, k):
    def vol(values):
        rows = [(i, "A", repr(v)) for i, v in enumerate(values)]
        return moments.volatility(tick_records(log_df(spark, rows), "fail")).first()["volatility"]

    base = vol(xs)
    sq = sum(v * v for v in xs)
    shuffled = list(xs)
    random.Random(1).shuffle(shuffled)
    assert vol(shuffled) == pytest.approx(base, rel=1e-9, abs=1e-12 * sq)
    assert vol([v * k for v in xs]) == pytest.approx(base * k * k, rel=1e-9, abs=1e-12 * sq * k * k)
    shifted = [v + shift for v in xs]
    assert vol(shifted) == pytest.approx(base, rel=1e-6, abs=1e-9 * sum(v * v for v in shifted))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    data=st.lists(
        st.tuples(st.sampled_from(["QRX", "a b", "Ð1"]), st.floats(min_value=1e-6, max_value=1e5)),
        min_size=1,
        max_size=60,
    ),
    span=st.integers(min_value=1, max_value=9),
)
def test_running_moments_match_brute_force_for_any_chunk_width(spark, data, span):
    rows = [(i * 2, key, p) for i, (key, p) in enumerate(data)]
    landed = [(s, k, repr(p)) for s, k, p in rows] + [(s, k, repr(p)) for s, k, p in rows[::3]]  # copies
    got = moments.running_moments(tick_records(log_df(spark, landed), "fail", dedupe=False), chunk_span=span).collect()
    want = brute_running(rows)
    assert len(got) == len(rows)
    for r in got:
        n, s, ss, m2 = want[r["seq"]]
        assert r["n"] == n
        assert r["price_sum"] == pytest.approx(s, rel=1e-9)
        assert r["price_sum_sq"] == pytest.approx(ss, rel=1e-9)
        assert r["m2"] == pytest.approx(m2, rel=1e-9, abs=1e-12 * ss)


def test_a_hot_symbol_is_split_across_tasks(spark):
    from pyspark.sql import functions as F

    from volatica.operators.moments import _chunked

    # A made-up log where one symbol holds 90% of the ticks.
    rows = [(i, "QRX" if i % 10 else f"S{i}", "1.0") for i in range(2000)]
    ticks = tick_records(log_df(spark, rows), "fail", dedupe=False)
    chunked = _chunked(ticks, "id", "seq", 100).withColumn("_task", F.spark_partition_id())
    biggest_group = chunked.groupBy("id", "_chunk").count().agg(F.max("count")).first()[0]
    assert biggest_group <= 100
    # Small data would be coalesced into one task; look at the placement without that.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = [r["_task"] for r in chunked.filter(F.col("id") == "QRX").select("_task").distinct().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) > 1
    got = moments.running_moments(ticks, chunk_span=100).filter("id = 'QRX'").agg(F.max("n")).first()[0]
    assert got == 1800
