"""Spark session helpers: recommended settings and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Timestamps are read and bucketed in UTC;
# adaptive execution re-plans joins and coalesces or splits skewed shuffle
# partitions at run time; speculation stays off because the fetch job has
# side effects.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.speculation": "false",
    # Streaming state (per-key aggregates kept without a watermark) lives in
    # RocksDB on local disk with changelog checkpoints, not in JVM memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cinerank",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects that name a key twice parse; the last value wins.

    Such objects are valid JSON, but Spark rejects them by default.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on
    the SparkContext).  Only a local session without one gets a fresh
    temporary folder; a cluster session must name a shared folder, because
    executors on other machines cannot see a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="cinerank-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Folder that holds the stage tables, which later sessions read again.

    ``cinerank.warehouse.dir`` names it explicitly; otherwise it is a
    ``warehouse`` folder in ``spark.checkpoint.dir``, or beside the checkpoints
    of a session that was given their folder in another way.
    """
    explicit = spark.conf.get("cinerank.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    folder = checkpoint_dir(spark)
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or folder).rstrip('/')}/warehouse"


def new_run_id() -> str:
    """A unique, time-free id for one run's output folders."""
    return uuid.uuid4().hex[:12]


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Jobs that run Python on executors (Arrow batches, grouped pandas
    functions) pickle references to functions of this package.  A local
    session's workers may not share the caller's import path, so the
    package is zipped once per SparkContext and added with ``addPyFile``.
    On a cluster the package is deployed like any PySpark dependency
    (``spark-submit --py-files cinerank.zip`` or installed on the
    executors), and nothing is written to the driver machine here.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not _is_local(spark):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="cinerank-pkg-")
    archive = os.path.join(out_dir, "cinerank.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
