"""Jobs of the collection stage: catalog, fetch bookkeeping and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import catalog as cat_ops
from cinerank.operators import checkpoint as ck_ops
from cinerank.operators import records as rec_ops
from cinerank.sources.files import input_stage, path_exists, stored_stage, write_ids, write_stage
from cinerank.sources.tables import SCHEMAS, Tables, table_path


def catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """The movie catalog of the dumps in ``root`` (not stored)."""
    t = Tables(spark, root)
    return cat_ops.build_catalog(t.title_basics, t.title_ratings)


def enriched_table(spark: SparkSession, root: str) -> DataFrame:
    """The enriched catalog of ``root`` (not stored)."""
    return rec_ops.enrich_catalog(catalog_table(spark, root), Tables(spark, root).fetch_records)


def stored_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The enriched catalog of ``root``, stored once for all jobs that read it several times."""
    return stored_stage(spark, root, "enriched", lambda: enriched_table(spark, root))


def checkpoint_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the fetch checkpoint; without a checkpoint nothing is done yet."""
    if path_exists(spark, table_path(root, "processed_ids")):
        return Tables(spark, root).processed_ids
    return spark.createDataFrame([], SCHEMAS["processed_ids"])


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the catalog, and write its ids as the fetch input list."""
    stored = write_stage(catalog_table(spark, root), "catalog")
    write_ids(stored, "fetch_input_ids")
    return stored


def pending_fetch_ids(spark: SparkSession, root: str) -> DataFrame:
    """Catalog ids not yet in the checkpoint, written as the next fetch input."""
    pending = ck_ops.pending_fetch_ids(catalog_table(spark, root), checkpoint_lines(spark, root))
    write_ids(pending, "fetch_pending_ids")
    return pending


def fetch_progress(spark: SparkSession, root: str) -> DataFrame:
    """Catalog ids, distinct checkpointed ids and ids still pending."""
    return ck_ops.fetch_progress(catalog_table(spark, root), checkpoint_lines(spark, root))


def reconcile_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint rebuilt from the stored records, written one id per line.

    From then on the fetch reads it in place of the folder's own checkpoint.
    """
    ids = ck_ops.reconcile_checkpoint(Tables(spark, root).fetch_records)
    write_ids(ids, input_stage(spark, root, "processed_ids"))
    return ids


def invalid_fetch_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose body is not a JSON object, written to quarantine."""
    bad = rec_ops.invalid_fetch_records(Tables(spark, root).fetch_records)
    return write_stage(bad, "fetch_records_quarantine")


def latest_fetch_records(spark: SparkSession, root: str) -> DataFrame:
    """One kept record per id."""
    return rec_ops.latest_fetch_records(Tables(spark, root).fetch_records)


def extract_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata fields of every JSON-object record; other rows are quarantined."""
    records = Tables(spark, root).fetch_records
    write_stage(rec_ops.invalid_fetch_records(records), "fetch_records_quarantine")
    return rec_ops.extract_metadata(records)


def enrich_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movies with their kept metadata, stored as the enriched table."""
    return write_stage(enriched_table(spark, root), "enriched")


def metadata_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per metadata field: values, placeholders and nulls over enriched movies."""
    return rec_ops.metadata_completeness(enriched_table(spark, root))


def fetch_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Error answers per message, with the ids still lacking a success."""
    return rec_ops.fetch_error_report(Tables(spark, root).fetch_records)


def fetch_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stored records per day by outcome, with refetches."""
    return rec_ops.fetch_activity_daily(Tables(spark, root).fetch_records)


def catalog_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Movies, mean rating and votes per release decade."""
    return cat_ops.catalog_by_decade(catalog_table(spark, root))


def genre_decade_counts(spark: SparkSession, root: str) -> DataFrame:
    """Movies per genre and decade."""
    return cat_ops.genre_decade_counts(catalog_table(spark, root))


def approx_vote_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate vote-count percentiles per decade."""
    return cat_ops.approx_vote_quantiles(catalog_table(spark, root))
