"""Session settings and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
The cluster names it in ``spark.checkpoint.dir``; jobs read it from the
session and never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every folio job relies on: UTC clocks, ANSI SQL, adaptive
# execution with skew-join splitting, and a RocksDB state store so streaming
# state can outgrow executor memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "folio",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with folio's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or else a
    ``folio`` folder in the SQL warehouse, which a cluster also keeps on
    shared storage.

    Also registers it as the RDD checkpoint folder when none is set yet, so
    ``DataFrame.checkpoint()`` writes there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = warehouse.rstrip("/") + "/folio-shared"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/folio/{label}-{uuid.uuid4().hex[:12]}"
