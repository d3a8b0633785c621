"""The resumable metadata fetch over the catalog of a folder of input tables."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import checkpoint as ck_ops
from cinerank.operators import fetching
from cinerank.plans.catalog import catalog_table, checkpoint_lines
from cinerank.session import new_run_id
from cinerank.sources.files import (checkpoint_ids, input_stage, latest_stage, path_exists, scan_ids, state_path,
                                    write_stage)

# Keys asked for between two commits.
SLICE_KEYS = 10_000


def fetch_metadata(spark: SparkSession, root: str, transport_factory, state: str | None = None,
                   policy: fetching.RetryPolicy = fetching.RetryPolicy(), concurrency: int = 20,
                   sleep=time.sleep, slice_keys: int = SLICE_KEYS) -> DataFrame:
    """Fetch every catalog id that is not done yet, slice by slice.

    The answers of each slice are stored under ``state`` before the next one
    starts, so a run that stops half way loses one slice at most.  An id is
    done if an answer is stored, or if the checkpoint has it: the reconciled
    one, or else that of the folder.  Since the stored answers count, it does
    no harm if a run stops before it has added a slice to the checkpoint file
    (``<state>/processed_ids``, one id per line).  Ids that got no answer stay
    pending.

    Returns this run's answers: ``imdb_id, raw, status, attempts, fetched_at,
    error`` per id asked.
    """
    state = state or state_path(spark, root, "fetch")
    answers, run = f"{state}/answers", f"run={new_run_id()}"
    reconciled = latest_stage(spark, input_stage(spark, root, "processed_ids"))
    done = scan_ids(spark, reconciled) if reconciled else checkpoint_ids(checkpoint_lines(spark, root))
    if path_exists(spark, answers):
        done = done.unionByName(fetching.answered(spark.read.parquet(answers)).select("imdb_id"))
    pending = write_stage(ck_ops.pending_ids(catalog_table(spark, root), done), "fetch_pending")
    slices = math.ceil(pending.count() / slice_keys)
    for number in range(slices):
        keys = pending.filter(F.pmod(F.xxhash64("imdb_id"), F.lit(slices)) == number)
        path = f"{answers}/{run}/slice={number}"
        fetching.fetch_records(keys, transport_factory, policy, concurrency, sleep).write.parquet(path)
        (fetching.answered(spark.read.parquet(path)).select(F.col("imdb_id").alias("value"))
         .write.mode("append").text(f"{state}/processed_ids"))
    if not slices:
        return spark.createDataFrame([], fetching.FETCH_SCHEMA)
    return spark.read.schema(fetching.FETCH_SCHEMA).parquet(f"{answers}/{run}")
