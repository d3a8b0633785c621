"""Readers and writers for the file formats the jobs exchange.

Stage tables are written as new run folders under the session's work
folder and never overwritten in place: a table is replaced by writing a
newer run, and readers take the newest complete run.  Nothing is deleted,
so an executor lost mid-write can only leave an incomplete folder behind,
which readers skip because it lacks a ``_SUCCESS`` marker.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import __version__
from cinerank.functions.text import strip_ws
from cinerank.session import new_run_id, work_dir

TSV_NULL = "\\N"


def scan_tsv(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read a (gzipped) tab-separated dump with a header row in every file.

    ``\\N`` and empty fields are null, and quotes are ordinary characters, so a
    title may start with an unmatched quote.  Columns are selected and cast
    **by header name**, since a dump may carry more columns than the ones
    used.  A value that does not fit its type is null, as are the fields that
    a short line lacks.
    """
    raw = (spark.read.option("sep", "\t").option("header", True)
           .option("nullValue", TSV_NULL).option("quote", "")
           .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path))
    return raw.select([F.col(name).try_cast(dtype).alias(name) for name, dtype in columns.items()])


def scan_ndjson(spark: SparkSession, path: str, schema: str = "imdb_id STRING, raw STRING",
                unreadable: str | None = None) -> DataFrame:
    """Read JSON lines with a declared schema (no inference pass).

    A nested value read as a string keeps the text it has in the file.  With
    ``unreadable``, a column of that name holds every line that is no JSON
    object of this schema, and is null elsewhere.
    """
    reader = spark.read
    if unreadable:
        schema = f"{schema}, {unreadable} STRING"
        reader = reader.option("columnNameOfCorruptRecord", unreadable)
    return reader.schema(schema).option("mode", "PERMISSIVE").json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path, or anything that matches its pattern, exists."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    return found is not None and len(found) > 0


def scan_ids(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    """Read one id per line; strip white space and drop blank lines.

    A missing checkpoint is an empty id set when ``missing_ok``.
    """
    if missing_ok and not path_exists(spark, path):
        lines = spark.createDataFrame([], "line STRING")
    else:
        lines = spark.read.text(path).withColumnRenamed("value", "line")
    return checkpoint_ids(lines)


def checkpoint_ids(lines: DataFrame, col: str = "line") -> DataFrame:
    """Checkpoint lines as ids: white space stripped, blanks dropped."""
    ids = strip_ws(F.col(col))
    return lines.select(ids.alias("imdb_id")).filter(F.col("imdb_id") != "")


def stage_path(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """Folder of a new run of stage table ``name``."""
    run = run_id or f"{time.time_ns():020d}-{new_run_id()}"
    return f"{work_dir(spark)}/{name}/run={run}"


def write_stage(df: DataFrame, name: str, run_id: str | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new run of stage table ``name`` and read it back.

    Reading the written files back cuts the lineage, so later stages and
    retried tasks start from stored data instead of recomputing the chain.
    """
    spark = df.sparkSession
    path = stage_path(spark, name, run_id)
    df.write.mode("errorifexists").format(fmt).save(path)
    if fmt == "text":
        return spark.read.text(path)
    return spark.read.format(fmt).load(path)


def write_ids(df: DataFrame, name: str, col: str = "imdb_id", run_id: str | None = None) -> DataFrame:
    """Write one id per line, as a fetch input list or a checkpoint."""
    return write_stage(df.select(F.col(col).alias("value")), name, run_id, fmt="text")


def latest_stage(spark: SparkSession, name: str) -> str | None:
    """Path of the newest complete run of a stage table, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/{name}")
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    runs = sorted(
        (s.getPath().toString() for s in fs.listStatus(root)
         if s.isDirectory() and s.getPath().getName().startswith("run=")),
        reverse=True)
    for run in runs:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{run}/_SUCCESS")):
            return run
    return None


def input_stage(spark: SparkSession, folder: str, name: str) -> str:
    """Name of the stage table ``name`` made from the tables in ``folder`` as they are now.

    It changes with the number, size and age of the input files, and with the
    version of this package, so a stored table is never taken for newer input.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    stamp = [__version__, fs.makeQualified(path).toString()]
    for entry in sorted(fs.listStatus(path), key=lambda e: e.getPath().getName()):
        held = fs.getContentSummary(entry.getPath())
        newest = fs.getFileStatus(fs.resolvePath(entry.getPath())).getModificationTime()
        stamp += [entry.getPath().getName(), str(held.getLength()), str(held.getFileCount()), str(newest)]
    return f"{name}/input={hashlib.sha256(chr(10).join(stamp).encode()).hexdigest()[:16]}"


def stored_stage(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stage table ``name`` of a folder of tables: the newest complete run, or else a new one."""
    stage = input_stage(spark, folder, name)
    found = latest_stage(spark, stage)
    return spark.read.parquet(found) if found else write_stage(build(), stage)


def state_path(spark: SparkSession, folder: str, name: str) -> str:
    """Fixed path for what a job keeps between runs over one folder of tables, such as a stream's checkpoint."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return f"{work_dir(spark)}/{name}/of={hashlib.sha256(f'{__version__} {whole}'.encode()).hexdigest()[:16]}"
