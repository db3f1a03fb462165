"""Session settings and the shared work folder.

Jobs that stage data (keyed rewrites, id assignment over shuffled input,
stream checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder must live on shared storage so that a
lost executor or a restarted driver still finds what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every kilnworks job expects. Times are compared as wall clock in
# UTC; adaptive execution coalesces small shuffles and splits skewed joins. JSON
# objects may repeat a name also beside values of other kinds.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "kilnworks", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (caller settings win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for staging")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one job step."""
    return f"{checkpoint_root(spark)}/kilnworks/{purpose}-{uuid.uuid4().hex}"
