"""Fetch bookkeeping: which catalog ids still need a metadata record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.json import is_json_object
from cinerank.sources.files import checkpoint_ids


def pending_ids(catalog: DataFrame, done_ids: DataFrame) -> DataFrame:
    """Catalog ids that the checkpoint does not mark as done (exact match)."""
    return catalog.select("imdb_id").join(done_ids.select("imdb_id"), "imdb_id", "left_anti")


def pending_fetch_ids(catalog: DataFrame, processed_lines: DataFrame) -> DataFrame:
    """Pending ids from raw checkpoint lines (stripped, blanks ignored)."""
    return pending_ids(catalog, checkpoint_ids(processed_lines))


def fetch_progress(catalog: DataFrame, processed_lines: DataFrame) -> DataFrame:
    """One row: catalog ids, distinct checkpoint ids and ids still pending.

    A single full outer join of catalog ids with distinct checkpoint ids
    feeds all three counts, so the catalog is scanned once.
    """
    done = checkpoint_ids(processed_lines).distinct().select(
        "imdb_id", F.lit(True).alias("_done"))
    cat = catalog.select("imdb_id", F.lit(True).alias("_cat"))
    both = cat.join(done, "imdb_id", "full_outer")
    return both.agg(
        F.count_if(F.col("_cat").isNotNull()).cast("bigint").alias("total_ids"),
        F.count_if(F.col("_done").isNotNull()).cast("bigint").alias("processed_ids"),
        F.count_if(F.col("_cat").isNotNull() & F.col("_done").isNull())
        .cast("bigint").alias("remaining_ids"))


def reconcile_checkpoint(records: DataFrame) -> DataFrame:
    """Checkpoint rebuilt from stored records: ids with a JSON-object record.

    Error answers count as done; unreadable lines do not.
    """
    return records.filter(is_json_object(F.col("raw"))).select("imdb_id").distinct()
