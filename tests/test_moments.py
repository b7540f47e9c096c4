"""Moments and volatility on hand-built series with known answers."""

import math

import pytest

from tests.helpers import log_df, tick_log
from volatica.operators import moments
from volatica.sources.logs import tick_records

# Thirty-one daily closes of one symbol, in order.
SAMPLE = [
    22847.18, 19196.4, 20558.64, 27048.24, 23440.93, 26810.8, 25412.43, 23497.75,
    21972.84, 24070.07, 23887.37, 21924.45, 20533.5, 19784.94, 20163.7, 21619.23,
    25266.39, 21424.17, 21417.31, 25348.42, 23009.24, 22481.77, 26324.28, 21112.2,
    21190.38, 23502.26, 23667.04, 22746.52, 22250.71, 22813.58, 22818.69,
]


def exact_m2(xs):
    from fractions import Fraction

    fs = [Fraction(x) for x in xs]
    mean = sum(fs) / len(fs)
    return float(sum((f - mean) ** 2 for f in fs))


def ticks(spark, prices, **kw):
    return tick_records(tick_log(spark, prices, **kw), on_error="fail")


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_sample_series_final_and_running(spark):
    t = ticks(spark, SAMPLE)
    final = by_id(moments.price_moments(t))["A"]
    assert final["n"] == 31
    assert final["price_sum"] == pytest.approx(708141.43, rel=1e-12)
    assert final["price_sum_sq"] == pytest.approx(16298833146.8413, rel=1e-12)
    assert final["m2"] == pytest.approx(122565892.56888387, rel=1e-10)
    running = {r["seq"]: r for r in moments.running_moments(tick_records(tick_log(spark, SAMPLE), "fail", dedupe=False), chunk_span=4).collect()}
    for n in (1, 2, 3, 31):
        r = running[n - 1]
        assert r["n"] == n
        assert r["m2"] == pytest.approx(exact_m2(SAMPLE[:n]), rel=1e-10, abs=1e-9)
    assert running[1]["m2"] == pytest.approx(6664097.3042, rel=1e-10)
    assert running[2]["m2"] == pytest.approx(6807102.585866666, rel=1e-10)


@pytest.mark.parametrize(
    "prices, stable",
    [
        ([5.0], 0.0),
        ([0.1, 0.1, 0.1], 0.0),
        ([22847.18] * 31, 0.0),
        ([1e9 + 1, 1e9 + 2, 1e9 + 3], 2.0),
    ],
)
def test_stable_edge_cases(spark, prices, stable):
    t = ticks(spark, prices)
    assert by_id(moments.volatility(t))["A"]["volatility"] == stable
    last = max(moments.running_volatility(tick_records(tick_log(spark, prices), "fail", dedupe=False), chunk_span=2).collect(), key=lambda r: r["seq"])
    assert last["volatility"] == pytest.approx(stable, abs=1e-12)


def test_tiny_prices_and_nan(spark):
    assert by_id(moments.volatility(ticks(spark, [1e-8, 2e-8, 3e-8])))["A"]["volatility"] == pytest.approx(2e-16, rel=1e-9)
    nan_row = by_id(moments.price_moments(ticks(spark, [1.0, float("nan"), 2.0])))["A"]
    assert all(math.isnan(nan_row[c]) for c in ("price_sum", "price_sum_sq", "m2"))
    inf_row = by_id(moments.price_moments(ticks(spark, [1.0, float("inf")])))["A"]
    assert inf_row["price_sum"] == float("inf") and math.isnan(inf_row["m2"])


def test_power_sums_keep_the_literal_formula(spark):
    vol = by_id(moments.volatility_power_sums(ticks(spark, [0.1, 0.1, 0.1])))["A"]["volatility"]
    s1, s2 = 0.1 + 0.1 + 0.1, 0.1 * 0.1 + 0.1 * 0.1 + 0.1 * 0.1
    # The plain sums lose the last bits: the result is not the exact 0.
    assert vol == pytest.approx(s2 - s1 * s1 / 3, abs=1e-17)
    assert abs(vol) < 1e-16


def test_copies_count_once_and_running_equals_final(spark):
    # Each record landed twice; odd rows mixed in. All made up for the test.
    records = []
    for i, p in enumerate([3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]):
        records += [(i * 3, "B" if i % 2 else "A", repr(p))] * 2
    records += [(100, None, "1.0"), (101, "A", "abc"), (102, "A", "  7.5 ")]
    log = log_df(spark, records)
    final = by_id(moments.price_moments(tick_records(log, "drop")))
    running = moments.running_moments(tick_records(log, "drop", dedupe=False), chunk_span=5).collect()
    assert final["A"]["n"] == 5 and final["B"]["n"] == 4
    for key in ("A", "B"):
        last = max((r for r in running if r["id"] == key), key=lambda r: r["seq"])
        for c in ("n", "price_sum", "price_sum_sq", "m2"):
            assert last[c] == pytest.approx(final[key][c], rel=1e-12)


def test_fail_mode_raises_on_a_bad_record(spark):
    # A corrupted price, made up for the test.
    log = log_df(spark, [(0, "A", "1.5"), (1, "A", "1,5")])
    with pytest.raises(Exception, match="bad tick record"):
        tick_records(log, "fail").collect()


def test_daily_moments_counts_late_ticks_in_their_own_day(spark):
    import datetime

    from volatica import schemas

    day = datetime.datetime(2025, 3, 1, 12, tzinfo=datetime.timezone.utc)
    rows = [
        (0, 0, "A", "1.0", day),
        (1, 0, "A", "3.0", day + datetime.timedelta(days=1)),
        (2, 0, "A", "5.0", day),  # later in seq, earlier in time
    ]
    t = tick_records(spark.createDataFrame(rows, schemas.LOG), "fail", with_ts=True)
    got = {(r["day"].isoformat(), r["n"], r["volatility"]) for r in moments.daily_moments(t).collect()}
    assert got == {("2025-03-01", 2, 8.0), ("2025-03-02", 1, 0.0)}


def test_merge_moments_adds_new_ticks_to_saved_sums(spark):
    state = spark.createDataFrame([("A", 2, 3.0, 5.0), ("C", 1, 2.0, 4.0)], "id string, n long, price_sum double, price_sum_sq double")
    new = ticks(spark, [3.0]).unionByName(ticks(spark, [10.0], key="B", start=10))
    got = by_id(moments.merge_moments(state, new))
    assert (got["A"]["n"], got["A"]["price_sum"], got["A"]["price_sum_sq"], got["A"]["volatility"]) == (3, 6.0, 14.0, 2.0)
    assert (got["B"]["n"], got["B"]["volatility"]) == (1, 0.0)
    assert (got["C"]["n"], got["C"]["volatility"]) == (1, 0.0)


def test_sample_series_power_sums_and_serving_float(spark):
    import numpy as np

    t = ticks(spark, SAMPLE)
    literal = by_id(moments.volatility_power_sums(t))["A"]["volatility"]
    exact = exact_m2(SAMPLE)
    s2 = sum(x * x for x in SAMPLE)
    # The literal formula stays within 4 n u S2 of the exact value (u = 2^-53).
    assert abs(literal - exact) <= 4 * len(SAMPLE) * 2.0**-53 * s2
    stable = by_id(moments.volatility(t))["A"]["volatility"]
    assert float(np.float32(stable)) == 122565896.0
