"""Session construction and shared working folders.

Jobs that persist intermediate tables (silver and gold layers, incremental
targets, stream checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "paddock",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data, named by ``spark.checkpoint.dir``.

    A session without that setting is refused: a folder chosen here would lie on one
    machine and not survive it. The setting is given when the session is built.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("build the session with spark.checkpoint.dir set to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/paddock/{label}-{uuid.uuid4().hex[:12]}"
