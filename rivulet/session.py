"""Session settings every job relies on, and the shared folder jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Hour and date buckets, timestamp parsing and formatting all follow the
    session zone; the access log is defined in UTC, so every job sets it.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (the folder the cluster names for
    checkpoints).  Only a local-mode session without that setting gets a
    fresh folder of its own, so tests and notebooks work out of the box; a
    cluster session without it is an error, since a machine-local folder is
    not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # SparkContext adds a random sub-folder; use its parent.
            configured = current.rsplit("/", 1)[0]
    if not configured:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="rivulet-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job's tables."""
    return "/".join([shared_dir(spark), "rivulet", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used folder under the shared folder for one run."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Jobs that run user Python code (pandas UDFs, ``mapInPandas``, state
    functions) need ``rivulet`` on the workers.  On a cluster the package is
    installed on the executors; a local session started from elsewhere gets
    a zipped copy through ``addPyFile``, once.
    """
    import zipfile

    import rivulet

    sc = spark.sparkContext
    if getattr(sc, "_rivulet_shipped", False):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(rivulet.__file__)))
    on_path = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if root in on_path or os.path.abspath(os.getcwd()) == root:
        sc._rivulet_shipped = True
        return
    if not (sc.master or "").startswith("local"):
        sc._rivulet_shipped = True
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="rivulet-pkg-"), "rivulet.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _dirs, files in os.walk(os.path.join(root, "rivulet")):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._rivulet_shipped = True
