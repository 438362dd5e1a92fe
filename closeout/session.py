"""Session helpers: a local session for development, and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "closeout") -> SparkSession:
    """A local session configured as the jobs expect: AQE on, UI off, wall-clock times."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())


def freeing_session(spark: SparkSession) -> SparkSession:
    """A new session with the settings of `spark` that frees a query's shuffle files when the query ends.

    Otherwise they stay until the driver collects its garbage. It suits long jobs of many steps that each
    run once; a frame that runs again has to make its shuffle files anew.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.get(key, None) != value:
            own.conf.set(key, value)
    own.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    own.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    own.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return own


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    It is the session's `spark.checkpoint.dir`. Only a local session without one gets a
    fresh temporary folder; on a cluster a machine-local folder would be wrong, so the
    setting is required there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="closeout-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job `name`."""
    return f"{shared_dir(spark)}/closeout/{name}/{uuid.uuid4().hex}"
