"""Session helpers: where jobs store their outputs, and a ready session for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, stream checkpoints and stage records.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder, so that tests and laptop runs
    work; a cluster session without it is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder")
            root = tempfile.mkdtemp(prefix="panelforge-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the work root."""
    return f"{work_root(spark)}/panelforge/{job}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """Session for running the jobs on one machine."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("panelforge")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
