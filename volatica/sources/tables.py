"""Readers of the landed tables, always with a declared schema.

A folder of landed tables holds one Parquet dataset per table, named
``<table>.parquet``. Other formats and transports are passed through to
``DataFrameReader``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volatica import schemas

# What one micro-batch reads at most, unless the options say otherwise.
MICRO_BATCH_BYTES = 64 << 30
MICRO_BATCH_OFFSETS = 500_000_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is; a single landed file as a
    one-file glob, since a file stream source lists a folder or a pattern."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a log in its earliest-to-latest extent as ``(seq, log_partition, key, value, ts)``.

    ``fmt='kafka'`` reads a topic from its earliest offset (``path`` is the
    topic) and maps offset, partition, key, value and timestamp to the log
    columns; it needs the Kafka connector on the classpath.
    """
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("subscribe", path).option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return _kafka_as_log(reader.load())
    reader = spark.read.schema(schemas.LOG)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(path)


def read_log_stream(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a log as a stream from its earliest record, as ``(seq, log_partition, key, value, ts)``.

    Takes any ``DataStreamReader`` option. A micro-batch reads ``MICRO_BATCH_BYTES``
    of files or ``MICRO_BATCH_OFFSETS`` records of a topic at most, unless an option
    such as ``maxFilesPerTrigger`` sets another limit.
    """
    if not any(k.lower().startswith("max") and k.lower().endswith("pertrigger") for k in options or {}):
        limit = {"maxOffsetsPerTrigger": MICRO_BATCH_OFFSETS} if fmt == "kafka" else {"maxBytesPerTrigger": MICRO_BATCH_BYTES}
        options = {**(options or {}), **limit}
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", path).option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return _kafka_as_log(reader.load())
    reader = spark.readStream.schema(schemas.LOG)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(path)


# Kafka offsets are numbered per partition. A key stays in its partition, so they
# are unique and rising within each key, as ``seq`` has to be.
def _kafka_as_log(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("seq"),
        F.col("partition").alias("log_partition"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )
