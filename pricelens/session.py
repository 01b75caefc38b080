"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "pricelens",
                  shuffle_partitions: int | None = None, driver_memory: str | None = "8g") -> SparkSession:
    """Create or reuse a session with the settings every job assumes.

    UTC session time, adaptive execution with partition coalescing and skew-join
    splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if driver_memory and master and master.startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local session (a single machine or a test) gets a
    fresh folder under the system temporary directory, registered so later calls agree;
    any other session must name a shared folder, since executors on other machines
    could not see a local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage for this cluster session")
        conf = tempfile.mkdtemp(prefix="pricelens-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``pricelens.output.root`` or one under the shared folder."""
    root = spark.conf.get("pricelens.output.root", None)
    if root:
        return root
    root = os.path.join(shared_dir(spark), "pricelens-output")
    spark.conf.set("pricelens.output.root", root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the output root for one run of one job."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
