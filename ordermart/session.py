"""Session helpers: a ready-made local session and the shared storage folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "ordermart") -> SparkSession:
    """A local session with the settings the library is tuned for.

    Cluster jobs bring their own session; this one is for tests, benchmarks
    and notebooks. AQE is on so that shuffle partitions coalesce and skewed
    join partitions split at run time; the UI is off; clocks are UTC.
    """
    session = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def storage_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep tables, logs and stream checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage. Only a local session without one gets a
    fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ordermart jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_run_path(spark: SparkSession, name: str) -> str:
    """A folder under the storage root that no earlier run has used."""
    return f"{storage_root(spark)}/ordermart/{name}-{uuid.uuid4().hex[:12]}"
