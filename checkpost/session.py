"""Session helpers: the shared work folder and a local session for command-line runs."""

from __future__ import annotations

import tempfile
import uuid
from hashlib import sha256

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by `spark.checkpoint.dir`.

    Jobs write intermediate and result tables below it so that they survive
    the loss of an executor. On a local master with no folder configured a
    fresh scratch folder is created and registered; on a cluster the setting
    is required.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="checkpost-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/checkpost/{job}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, base: str) -> str:
    """The folder under the shared folder where a job keeps what it has done with the data folder `base`.

    It is the same in every run, so a job can go on where its last run ended.
    """
    return f"{shared_dir(spark)}/checkpost/{job}-{sha256(base.rstrip('/').encode()).hexdigest()[:12]}"


def local_session(cores: int = 8, app: str = "checkpost") -> SparkSession:
    """A local session with the settings the package expects (UTC, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
