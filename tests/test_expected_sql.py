"""Jobs against expected-result SQL run on DuckDB over the same landed tables."""

import pandas as pd
import pytest

from tests.compare import assert_same_rows, duck_rows
from volatica.plans import jobs
from volatica.plans.expected_sql import JOB_SQL

# Key columns of each job's rows.
KEYS = {
    "sliding_volatility": ["seq"],
    "volatility_at_tick": ["seq"],
    "price_repair_job": ["id"],
    "ingest_append_refresh": ["id"],
    "topic_replay": ["topic", "seq"],
    "symbol_universe": ["id"],
    "daily_history_scan": ["history_id"],
    "close_ticks": ["history_id", "bar_index"],
    "history_volatility_batch": ["id"],
    "history_volatility_by_currency": ["id", "currency"],
    "catalog_coverage": ["id"],
    "refetch_close_conflicts": ["id", "currency", "time"],
    "tick_log_read": ["seq"],
    "tick_log_quarantine": ["seq"],
    "price_moments": ["id"],
    "volatility": ["id"],
    "volatility_power_sums": ["id"],
    "volatility_record": ["id"],
    "running_moments": ["seq"],
    "running_volatility": ["seq"],
    "live_chain_job": ["id", "n"],
    "stream_moments": ["id"],
    "stream_running_moments": ["seq"],
    "stream_running_volatility": ["seq"],
    "daily_tick_moments": ["id", "day"],
    "top_volatile_symbols": ["id"],
    "serving_gaps": ["id"],
    "serving_refresh_batch": ["id"],
    "moments_log_read": ["seq"],
    "moments_log_quarantine": ["seq"],
    "latest_by_key": ["key"],
    "latest_moments": ["id"],
    "volatility_from_moments_log": ["id"],
    "stale_snapshots": ["seq"],
    "moments_state_merge": ["id"],
    "volatility_log_read": ["seq"],
    "serving_mirror": ["id"],
    "serving_upsert": ["id"],
    "serving_mirror_diff": ["id"],
    "serving_scan": ["id"],
    "serving_staleness": ["id"],
    "serving_key_count": ["probe_id"],
    "log_quality_report": ["log"],
}

# Power-sum volatilities lose precision at high price levels; both engines sum
# in a different order, so compare them relative to the sum of squares.
LOOSE = {"volatility_power_sums": 1e-6, "live_chain_job": 1e-6, "moments_state_merge": 1e-6}


def test_every_expected_query_has_keys():
    assert set(JOB_SQL) == set(KEYS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOB_SQL))
def test_job_matches_expected_sql(spark, tables_dir, folder, name):
    root = tables_dir(folder)
    df = getattr(jobs, name)(spark, root)
    # Built from rows, not toPandas, so that a null integer stays null rather than NaN.
    got = pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns, dtype=object)
    want = duck_rows(root, JOB_SQL[name])
    tol = LOOSE.get(name, 1e-9)
    assert_same_rows(got, want, KEYS[name], rel=tol, abs_=tol)
