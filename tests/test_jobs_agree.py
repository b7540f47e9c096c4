"""Jobs without expected-result SQL against the batch jobs they must agree with."""

import math

import pytest
from pyspark.sql import functions as F

from volatica.plans import jobs
from volatica.sources import logs
from volatica.sources.log_sink import as_log_records

FOLDERS = ["odd", "sf0.001"]


def keyed(df, key, cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def same(a, b, rel=1e-9):
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (k, a[k], b[k])
                elif not math.isfinite(x) or not math.isfinite(y):
                    assert str(x) == str(y), (k, a[k], b[k])
                else:
                    assert x == pytest.approx(y, rel=rel, abs=rel), (k, a[k], b[k])
            else:
                assert x == y, (k, a[k], b[k])


@pytest.mark.parametrize("folder", FOLDERS)
def test_moments_job_ends_at_price_moments(spark, tables_dir, folder):
    root = tables_dir(folder)
    got = jobs.moments_job(spark, root)
    cols = ["n", "price_sum", "price_sum_sq"]
    same(keyed(got, "key", cols), keyed(jobs.price_moments(spark, root), "id", cols))
    # The published payload reads back as the same moments, non-finite sums included.
    payloads = logs.moments_records(as_log_records(got.select("key", F.col("n").alias("seq"), "value")), "drop")
    back = keyed(payloads, "id", ["n", "price_sum", "price_sum_sq"])
    same(back, keyed(got, "key", cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_volatility_equals_batch_stage_two(spark, tables_dir, folder):
    root = tables_dir(folder)
    got = jobs.stream_volatility(spark, root)
    same(keyed(got, "id", ["n", "volatility"]), keyed(jobs.volatility_from_moments_log(spark, root), "id", ["n", "volatility"]))
    assert all(r["created"].isdigit() for r in got.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_volatility_job_serving_table(spark, tables_dir, folder):
    root = tables_dir(folder)
    got = keyed(jobs.volatility_job(spark, root), "id", ["volatility"])
    updates = keyed(jobs.volatility_from_moments_log(spark, root).select("id", F.col("volatility").cast("float")), "id", ["volatility"])
    base = keyed(jobs.serving_scan(spark, root), "id", ["volatility"])
    same(got, {**base, **updates}, rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_end_to_end_stream_equals_batch_refresh(spark, tables_dir, folder):
    root = tables_dir(folder)
    got = keyed(jobs.end_to_end_stream(spark, root), "id", ["volatility"])
    same(got, keyed(jobs.serving_refresh_batch(spark, root), "id", ["volatility"]), rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_changelog_writers_read_back(spark, tables_dir, folder):
    root = tables_dir(folder)
    running = keyed(jobs.running_moments(spark, root).withColumn("k", F.concat_ws("|", "id", F.col("n").cast("string"))), "k", ["price_sum", "price_sum_sq"])
    written = jobs.moments_log_write(spark, root)
    assert written.count() == len(running)
    back = logs.moments_records(as_log_records(written), "drop").withColumn("k", F.concat_ws("|", "id", F.col("n").cast("string")))
    same(keyed(back, "k", ["price_sum", "price_sum_sq"]), running)

    vol = keyed(jobs.running_volatility(spark, root).withColumn("k", F.concat_ws("|", "id", F.col("n").cast("string"))), "k", ["volatility"])
    vlog = jobs.volatility_log_write(spark, root)
    parsed = logs.volatility_records(as_log_records(vlog), "drop").withColumn("k", F.concat_ws("|", "key", F.col("seq").cast("string")))
    assert all(r["created"] == "1751328000000" for r in parsed.collect())
    same(keyed(parsed, "k", ["volatility"]), vol)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_values_read_back_as_the_closes(spark, tables_dir, folder):
    root = tables_dir(folder)
    ticks = jobs.ingest_ticks(spark, root)
    closes = keyed(jobs.close_ticks(spark, root).withColumn("k", F.concat_ws("|", F.col("history_id").cast("string"), F.col("bar_index").cast("string"))), "k", ["price"])
    got = keyed(ticks.withColumn("k", F.concat_ws("|", F.col("history_id").cast("string"), F.col("bar_index").cast("string"))).withColumn("p", F.col("value").cast("double")), "k", ["p"])
    same(got, closes, rel=0)
    per_key = ticks.groupBy("key").agg(F.count("*").alias("n"), F.count_distinct("seq").alias("d")).collect()
    assert all(r["n"] == r["d"] for r in per_key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_tick_log_write_reads_back_as_the_ticks(spark, tables_dir, folder):
    root = tables_dir(folder)
    written = jobs.tick_log_write(spark, root)
    back = keyed(logs.tick_records(as_log_records(written), "fail"), "seq", ["id", "price"])
    same(back, keyed(jobs.tick_log_read(spark, root), "seq", ["id", "price"]), rel=0)
