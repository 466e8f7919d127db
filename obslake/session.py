"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


# Runtime settings the jobs depend on.
#  - UTC: stored epochs are UTC instants and `timestamp` is UTC text, so no
#    derived date or hour may depend on the host zone.
#  - Duplicate JSON keys resolve to the last one instead of failing a task.
#  - Adaptive execution re-plans joins at run time: small sides found by
#    shuffle statistics are broadcast, skewed partitions are split.
SESSION_PROFILE = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_PROFILE` to a session, including one handed in,
    and make this package importable in the session's Python workers."""
    for key, value in SESSION_PROFILE.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
    return spark


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Send a Python package to every executor with ``addPyFile``, once per
    Spark application.

    UDFs, ``mapInPandas`` functions and data sources are pickled by module
    reference, so workers must be able to import the package wherever they
    run.  The zip is built on the driver; Spark distributes it.
    """
    import tempfile
    import zipfile

    key = (spark.sparkContext.applicationId, os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    name = os.path.basename(os.path.abspath(package_dir))
    target = os.path.join(tempfile.mkdtemp(prefix=f"{name}-pkg-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)


ensure_utc = configure


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set up for a local session when unset."""
    base = shared_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        base = tempfile.mkdtemp(prefix="obslake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder.

    Tables, stream checkpoints and quarantine that a job writes go here, so a
    lost executor can always reread them.  Without a shared folder the session
    is a local one (as in tests) and a checkpoint folder is set up for it.
    """
    base = ensure_checkpoint_dir(spark).removeprefix("file:")
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    return path
