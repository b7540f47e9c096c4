"""Large tables are dealt to more tasks than the session's default."""

import os
import re
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from volatica.operators import in_time, moments, repair
from volatica.operators.changelog import moments_changelog
from volatica.session import new_run_dir
from volatica.sources.log_sink import write_log_batch
from volatica.sources.logs import tick_records

OPERATORS = {
    "running_moments": moments.running_moments,
    "running_volatility": moments.running_volatility,
    "judged_ticks": repair.judged_ticks,
    "known_at_tick": lambda t: in_time.known_at_tick(t, t.withColumn("volatility", F.col("price"))),
}


def test_a_log_is_put_in_order_before_its_texts_are_made(spark):
    rows = spark.createDataFrame([(key, n, float(n), float(n * n)) for n in range(50, 0, -1) for key in "AB"], "id string, n long, price_sum double, price_sum_sq double")
    folder, planned = new_run_dir(spark, "test-order"), []

    def render(ordered):
        planned.append(ordered._jdf.queryExecution().executedPlan().toString())
        return moments_changelog(ordered)

    written = write_log_batch(rows, folder, 0, by=("id", "n"), render=render, tasks=3)
    assert "rangepartitioning" in planned[0] and "Sort" in planned[0]
    files = sorted(name for name in os.listdir(urlparse(written).path) if name.startswith("part-"))
    found = [(r["key"], r["seq"], r["value"]) for name in files for r in spark.read.parquet(f"{written}/{name}").collect()]
    assert [x[:2] for x in found] == [(key, n) for key in "AB" for n in range(1, 51)]
    assert found[1][2] == '{"count":2,"sum":2.0,"sumOfSquares":4.0}' and len(files) > 1
