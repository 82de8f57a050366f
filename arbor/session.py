"""Session settings the jobs rely on, and the shared folder for written state."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Times are stored as wall-clock values without a zone.  Casting and formatting
# them must not shift values that fall into a daylight-saving gap, so every job
# runs with a UTC session zone.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet times in nanoseconds, which Spark has no type for, arrive as integers.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}

# Settings that help at scale but are safe to change; applied only when unset.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Lines of busy pages reach hundreds of KB and often stand next to each other, so a batch
    # for a Python worker is limited by its bytes too, not by its rows alone.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 1024 * 1024),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job in this package expects."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Thread lines reach hundreds of KB; keep Arrow batches to the walker
    # well below the default 10,000 rows so a batch of long lines stays small.
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000") == "10000":
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    shared_dir(spark)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Python functions that run in tasks (the thread walker, the NFC helper)
    are pickled by reference to this package, so executors must be able to
    import it.  The package is zipped once per SparkContext into the shared
    folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package)
    base = shared_dir(spark)
    if base.startswith("/") or base.startswith("file:"):
        local = work_dir(spark, "pyfiles").replace("file:", "")
    else:
        # addPyFile uploads from the driver, so the archive is built next to it.
        local = tempfile.mkdtemp(prefix="arbor-pyfiles-")
    archive = os.path.join(local, "arbor.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir``.  When it is unset and the
    session runs in local mode (tests, a laptop), a fresh folder is created and
    registered; on a cluster an unset folder is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    folder = tempfile.mkdtemp(prefix="arbor-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    base = shared_dir(spark)
    token = uuid.uuid4().hex[:12]
    path = f"{base}/{name}-{token}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
