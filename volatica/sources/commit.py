"""Write-once folders: the building block of the idempotent sinks.

A logical folder such as ``.../batch=7`` receives each write attempt in its own
sub-folder ``attempt=<id>``. An attempt counts once Spark's committer has
written its ``_SUCCESS`` marker. A folder that already holds a committed attempt
is not written again, so replaying a micro-batch or re-running a batch job adds
nothing, and nothing is ever deleted: an attempt cut short by a failure stays
uncommitted and is ignored by readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The committed attempt of ``folder`` (the first by name if several), or None."""
    fs, hpath, jvm = _fs(spark, folder)
    if not fs.exists(hpath):
        return None
    names = sorted(
        st.getPath().getName()
        for st in fs.listStatus(hpath)
        if st.getPath().getName().startswith("attempt=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    return f"{folder.rstrip('/')}/{names[0]}" if names else None


def write_once(df: DataFrame, folder: str) -> str:
    """Write ``df`` as Parquet into ``folder`` unless it already holds a committed attempt.

    Returns the path of the committed attempt.
    """
    existing = committed_attempt(df.sparkSession, folder)
    if existing:
        return existing
    target = f"{folder.rstrip('/')}/attempt=a{uuid.uuid4().hex}"
    df.write.parquet(target)
    return target


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder that the caller has written, so that its files appear at ``target`` all at once."""
    fs, to, jvm = _fs(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(source), to):
        raise OSError(f"cannot move {source} to {target}")


def child_ids(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Ids of the folders ``<root>/<prefix>=<id>``, committed or not, from one listing."""
    fs, hpath, _ = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    return [
        st.getPath().getName().split("=", 1)[1]
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith(f"{prefix}=")
    ]


def committed_children(spark: SparkSession, root: str, prefix: str, ids=None) -> dict[str, str]:
    """``{id: committed attempt path}`` of the folders ``<root>/<prefix>=<id>`` (all ids, or ``ids``)."""
    out = {}
    for i in child_ids(spark, root, prefix):
        if ids is None or i in ids:
            attempt = committed_attempt(spark, f"{root.rstrip('/')}/{prefix}={i}")
            if attempt:
                out[i] = attempt
    return out


def read_committed(spark: SparkSession, root: str, prefix: str, ids=None, schema=None) -> DataFrame | None:
    """One scan over the committed attempts of ``<root>/<prefix>=<id>`` (all ids, or ``ids``).

    The ``prefix`` column holds each row's id. Returns None when nothing is committed.
    """
    found = committed_children(spark, root, prefix, ids)
    wanted = [found[i] for i in sorted(found)]
    if not wanted:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*wanted).drop("attempt")
