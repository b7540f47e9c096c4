"""Session helpers: building a session and locating the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``. On a cluster that folder is shared storage and must
be set; only a local-mode session without the setting gets a temporary folder
of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "volatica", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Session with the settings the engine relies on: UTC, AQE, Arrow."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Partitions sized for executor memory at any scale; AQE coalesces small ones.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        # Streaming state (de-duplication, moments) outgrows memory on a cluster.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and streaming state."""
    sc = spark.sparkContext
    root = sc.getConf().get(WORK_CONF, None)
    if not root:
        try:
            root = spark.conf.get(WORK_CONF)
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="volatica-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{WORK_CONF} is not set: point it at shared storage (for example an object-store "
            "or HDFS folder) so that jobs can write checkpoints and intermediate tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/volatica/{job}/{uuid.uuid4().hex}"
