"""Source helpers: the Kafka column mapping, stream paths, fail mode and the command line."""

import datetime
import os
import subprocess
import sys

import pytest

from tests.helpers import log_df
from volatica.session import new_run_dir
from volatica.sources import logs
from volatica.sources.tables import _kafka_as_log, stream_path, table_path


def test_kafka_records_map_to_log_rows(spark):
    t = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    kafka = spark.createDataFrame(
        [(b"QRX", b"1.5", "ticks", 5000, 8, t), (None, b"2.5", "ticks", 0, 7, t)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    rows = sorted(_kafka_as_log(kafka).collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in rows] == [7, 8]
    assert (rows[1]["key"], rows[1]["value"], rows[1]["log_partition"]) == ("QRX", "1.5", 5000)


def test_stream_path_of_a_single_file_is_a_one_file_glob(spark, tables_dir):
    path = table_path(tables_dir("sf0.001"), "tick_log")
    assert stream_path(spark, path) == path[:-1] + "[" + path[-1] + "]"
    assert stream_path(spark, tables_dir("sf0.001")) == tables_dir("sf0.001")


def test_fail_mode_of_the_json_readers(spark):
    # Deliberately corrupted payloads, made up for the test.
    moments = log_df(spark, [(0, "A", '{"count":1,"sum":1,"sumOfSquares":1}'), (1, "A", "{bad")])
    with pytest.raises(Exception, match="bad moments record at seq 1"):
        logs.moments_records(moments, "fail").collect()
    results = log_df(spark, [(0, "A", '{"volatility":1,"id":"A","created":"1"}'), (1, "A", '{"id":"A"}')])
    with pytest.raises(Exception, match="bad volatility record at seq 1"):
        logs.volatility_records(results, "fail").collect()
    with pytest.raises(ValueError):
        logs.tick_records(moments, "ignore")


def test_command_line_writes_a_job(spark, tables_dir):
    out = f"{new_run_dir(spark, 'test-cli')}/volatility"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    work = new_run_dir(spark, "test-cli-work")
    cmd = [sys.executable, "-m", "volatica", "volatility", "--tables", tables_dir("sf0.001"), "--out", out,
           "--master", "local[2]", "--work", work]
    subprocess.run(cmd, cwd=repo, check=True, capture_output=True, timeout=600)
    assert spark.read.parquet(out).count() > 0


def test_work_root_comes_from_the_session(spark):
    from volatica.session import work_root

    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert work_root(spark) == configured.rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(work_root(spark))
