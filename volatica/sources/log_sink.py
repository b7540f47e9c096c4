"""Writers of changelogs as Parquet logs ``(seq, log_partition, key, value, ts)``.

A log folder holds one write-once sub-folder per batch, ``batch=<id>``
(see ``volatica.sources.commit``): a batch that is already written is not
written again, so replaying a micro-batch or re-running a job on the same
input adds no records. Streaming jobs use the micro-batch id; batch jobs use a
fingerprint of their input files, so the same input always lands in the same
batch while new input lands in a new one.

Within a batch, each file is sorted by ``(key, seq)`` with a local sort; the
writer adds no shuffle, and a hot key is never gathered into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatica import schemas
from volatica.sources.commit import committed_children, read_committed, write_once

# Partitions of the published logs, as the key-hashed log they model.
LOG_PARTITIONS = 3


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def input_fingerprint(*inputs: DataFrame) -> str:
    """A short id of the files behind ``inputs``: their paths, sizes and modification times.

    Statuses come from one listing per folder, not one call per file, so the
    cost on the driver grows with the number of folders.
    """
    digest = hashlib.sha1()
    for df in inputs:
        spark = df.sparkSession
        files = {urlparse(f).path: f for f in df.inputFiles()}
        folders = sorted({f.rsplit("/", 1)[0] for f in files.values()})
        for folder in folders:
            fs, hpath = _fs(spark, folder)
            for status in sorted(fs.listStatus(hpath), key=lambda st: st.getPath().toString()):
                name = urlparse(status.getPath().toString()).path
                if name in files:
                    digest.update(f"{name}|{status.getLen()}|{status.getModificationTime()}\n".encode())
    return "in" + digest.hexdigest()[:16]


def as_log_records(records: DataFrame, ts=None) -> DataFrame:
    """``(key, seq, value, ...)`` to the log shape; extra columns are kept after the log columns."""
    extra = [c for c in records.columns if c not in ("key", "seq", "value", "ts", "log_partition")]
    return records.select(
        F.col("seq").cast("long").alias("seq"),
        F.pmod(F.xxhash64("key"), F.lit(LOG_PARTITIONS)).cast("int").alias("log_partition"),
        F.col("key"),
        F.col("value"),
        (ts if ts is not None else F.current_timestamp()).alias("ts"),
        *extra,
    )


@dataclass(frozen=True)
class TopicTarget:
    """A message topic; ``options`` are those of the writer, such as ``kafka.bootstrap.servers``."""

    topic: str
    options: dict = field(default_factory=dict)
    fmt: str = "kafka"

    def send(self, records: DataFrame) -> None:
        """Send ``(key, seq, value)``, each key's records in rising ``seq`` by one task, as only one producer keeps an order."""
        in_order = records.repartition("key").sortWithinPartitions("key", "seq")
        rows = in_order.select(F.lit(self.topic).alias("topic"), F.col("key").cast("binary"), F.col("value").cast("binary"))
        rows.write.format(self.fmt).options(**self.options).mode("append").save()


def write_log_batch(
    records: DataFrame,
    path: str,
    batch: str | int,
    topics: TopicTarget | None = None,
    by: tuple[str, str] = ("key", "seq"),
    render: Callable[[DataFrame], DataFrame] | None = None,
    tasks: int | None = None,
) -> str:
    """Write ``records`` as batch ``batch`` of the log at ``path`` unless that batch is written already.

    ``render`` makes the log's records of rows in the order ``by``, their key and number. Rows are put in order
    first, as finding the ranges goes over them once more. ``tasks`` is the number of ranges.

    Files read in name order give each key's records in rising ``seq``; ranges also split a hot key. With
    ``topics`` the records written are also sent there; a batch that is replayed is sent again.
    """
    ranges = records.repartitionByRange(*by) if tasks is None else records.repartitionByRange(tasks, *by)
    in_order = ranges.sortWithinPartitions(*by)
    written = write_once(as_log_records(render(in_order) if render else in_order), f"{path.rstrip('/')}/batch={batch}")
    if topics is not None:
        topics.send(records.sparkSession.read.schema(schemas.LOG).parquet(written))
    return written


def log_files(path: str) -> str:
    """Pattern of the files of the log at ``path``, for streams that follow it.

    A stream also sees what a failed write left behind, so it may get a record twice; equal keys and numbers tell.
    """
    return f"{path.rstrip('/')}/batch=*/attempt=*"


def read_log_batches(spark: SparkSession, path: str, exclude_batch: str | int | None = None) -> DataFrame | None:
    """The committed batches of a log written by ``write_log_batch``, with a ``batch`` column."""
    found = committed_children(spark, path, "batch")
    ids = [i for i in found if exclude_batch is None or i != str(exclude_batch)]
    return read_committed(spark, path, "batch", ids=ids) if ids else None


def max_seq(spark: SparkSession, path: str, exclude_batch: str | int | None = None) -> int | None:
    """Highest offset in the log at ``path``, leaving out one batch; None when there is none."""
    log = read_log_batches(spark, path, exclude_batch)
    if log is None:
        return None
    row = log.agg(F.max("seq").alias("m")).first()
    return None if row["m"] is None else int(row["m"])


def read_written_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log written by ``write_log_batch``: its declared columns and ``batch``."""
    log = read_log_batches(spark, path)
    if log is None:
        return spark.createDataFrame([], schemas.LOG).withColumn("batch", F.lit(None).cast("string"))
    return log.select(*[F.col(f.name).cast(f.dataType) for f in schemas.LOG.fields], F.col("batch").cast("string"))
