"""Session helpers: building a session for command-line use and locating the
shared folder where jobs keep their models, tables, sinks and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "sigclass", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    Adaptive execution re-plans joins and shuffle sizes at run time; the UI is
    left off. Extra settings are passed through unchanged.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The folder shared by all executors that this application may write to.

    It is the application's checkpoint folder, as named by the cluster setting
    ``spark.checkpoint.dir`` (or set on the context). Nothing local to one
    machine is ever used: without the setting the jobs refuse to run.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: the jobs need a folder shared by the cluster"
            )
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/sigclass/{job}/{uuid.uuid4().hex}"


def app_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root that lives as long as the application,
    for artifacts that later jobs of the same application reuse (models)."""
    return "/".join([shared_root(spark), "sigclass", *parts])
