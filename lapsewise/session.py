"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every lapsewise job relies on. Adaptive execution re-plans joins and
# shuffles at run time: it turns a shuffle join into a broadcast join only when
# the materialised side is below the broadcast threshold (a checked size), and it
# splits skewed join partitions, which matters because one customer may own a
# large share of all order lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lapsewise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured with :data:`RECOMMENDED_CONF`.

    On a cluster leave ``master`` as None so spark-submit decides. When no shared
    checkpoint folder is configured and the master is local, a scratch folder is
    created for this run (see :func:`storage_root`).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by lapsewise jobs.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or the one set
    with ``SparkContext.setCheckpointDir``). When neither is set and Spark runs in
    local mode, a fresh scratch folder is created and registered as the checkpoint
    folder. On a cluster an unset folder is an error: executors must share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="lapsewise-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under :func:`storage_root`, unique per call."""
    return f"{storage_root(spark)}/lapsewise/{job}/run-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which ``job`` keeps its state for one data folder, the same in every call."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{storage_root(spark)}/lapsewise/{job}/state-{name}"
