"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar parts and adaptive execution with
# skew splitting for the user-keyed joins.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "eventlab", **conf: str) -> SparkSession:
    """Create (or fetch) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
                       **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_job_settings(spark)
    return spark


def use_job_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ship_package(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (grouped pandas functions
    refer to it by name), unless the workers' path already has it."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    if root not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
        folder = tempfile.mkdtemp(prefix="eventlab-pkg-")
        archive = os.path.join(folder, "eventlab.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(package_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(base, name)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh private folder, so tests and
    single-machine runs work out of the box; a cluster session without the
    setting is an error, because executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="eventlab-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/eventlab/{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, job: str, folder: str) -> str:
    """The default output of a writing job over an input folder: the same path on every
    run, so a rerun replaces what the job wrote before."""
    return f"{checkpoint_root(spark)}/eventlab/{job}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python code."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path
