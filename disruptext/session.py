"""Session helpers: a configured SparkSession and the shared folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# One id per Python process: every output a job writes lives under this run's folder,
# so a job only ever replaces files that it wrote itself in the same run.
RUN_ID = uuid.uuid4().hex[:12]


def build_session(master: str | None = None, app_name: str = "disruptext", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a folder of its own, because there
    every task runs on this machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        root = tempfile.mkdtemp(prefix="disruptext-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder of this run under the shared root, for outputs and stream checkpoints."""
    return "/".join([shared_root(spark), "disruptext", RUN_ID, *parts])


def data_tag(data_dir: str) -> str:
    """A short folder name for a data folder, so outputs of different inputs never mix."""
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{base}-{uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(data_dir)).hex[:8]}"
