"""Session defaults and the shared work folder for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every cartflow job assumes: UTC times, adaptive execution (partition
# coalescing and skew-join splitting) sized for large inputs, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cartflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with cartflow's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode (tests, a laptop),
    a fresh local folder is created and recorded as the checkpoint folder.  On a
    cluster the setting is required: a machine-local folder would not survive
    the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cartflow jobs")
    base = tempfile.mkdtemp(prefix="cartflow-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder; returns the folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base
