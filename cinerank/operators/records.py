"""Stored metadata records: validation, de-duplication and field extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.dates import utc_date
from cinerank.functions.json import is_json_object, parse, top_level_string
from cinerank.functions.text import WS_WIDE, strip_ws

# The six metadata fields the catalog keeps, as top-level keys of a record.
METADATA_FIELDS = ["Runtime", "Director", "Actors", "Plot", "Country", "Language"]


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``is_object`` (raw is one JSON object) and ``is_error`` (its
    top-level ``Response`` is the string ``'False'``)."""
    obj = is_json_object(F.col("raw"))
    err = obj & F.coalesce(top_level_string(parse(F.col("raw")), "Response") == "False",
                           F.lit(False))
    return records.withColumn("is_object", obj).withColumn("is_error", err)


def invalid_fetch_records(records: DataFrame) -> DataFrame:
    """Rows whose raw text is not a JSON object, copied unchanged."""
    return records.filter(~is_json_object(F.col("raw"))).select("imdb_id", "fetched_at", "raw")


def metadata_fields(raw: F.Column, fields=METADATA_FIELDS) -> list:
    """The metadata fields of a record as string columns, values as decoded."""
    v = parse(raw)
    return [F.try_variant_get(v, f"$['{f}']", "string").alias(f) for f in fields]


def extract_metadata(records: DataFrame) -> DataFrame:
    """Six metadata fields per JSON-object record; repeated rows are kept."""
    valid = records.filter(is_json_object(F.col("raw")))
    return valid.select("imdb_id", *metadata_fields(F.col("raw")))


def kept_record() -> F.Column:
    """Aggregate choosing an id's record: successes before errors, then the
    latest ``fetched_at``, then the smallest raw text.

    ``min_by`` over an ordering struct is a partially aggregated reduction,
    so an id fetched many times is combined map-side and never gathered in
    one task; it also runs as streaming state.
    """
    order = F.struct(F.col("is_error"), F.negative(F.unix_micros("fetched_at")), F.col("raw"))
    return F.min_by(F.struct("fetched_at", "raw", "is_error"), order)


def latest_fetch_records(records: DataFrame) -> DataFrame:
    """One record per id, chosen by ``kept_record``."""
    c = classify_records(records).filter("is_object")
    return c.groupBy("imdb_id").agg(kept_record().alias("k")).select(
        "imdb_id", "k.fetched_at", "k.raw", "k.is_error")


def attach_metadata(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Catalog movies joined to their kept record's metadata fields."""
    joined = catalog.join(latest.select("imdb_id", "raw"), "imdb_id", "inner")
    return joined.select(*catalog.columns, *metadata_fields(F.col("raw")))


def enrich_catalog(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Catalog movies with the fields of their kept record (inner join)."""
    return attach_metadata(catalog, latest_fetch_records(records))


def metadata_completeness(enriched: DataFrame, fields=METADATA_FIELDS) -> DataFrame:
    """Per field: movies, nulls, ``'N/A'`` placeholders and real values.

    One aggregation pass computes every field's counts; ``stack`` then turns
    the single row into one row per field.
    """
    aggs = [F.count(F.lit(1)).alias("n_movies")]
    for f in fields:
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"{f}__null"))
        aggs.append(F.count_if(strip_ws(F.col(f), WS_WIDE) == "N/A").alias(f"{f}__na"))
    wide = enriched.agg(*aggs)
    pairs = ", ".join(f"'{f}', `{f}__null`, `{f}__na`" for f in fields)
    long = wide.selectExpr("n_movies", f"stack({len(fields)}, {pairs}) as (field, n_null, n_na)")
    return long.select(
        "field", F.col("n_movies").cast("bigint").alias("n_movies"),
        F.col("n_null").cast("bigint").alias("n_null"), F.col("n_na").cast("bigint").alias("n_na"),
        (F.col("n_movies") - F.col("n_null") - F.col("n_na")).cast("bigint").alias("n_value"))


def fetch_error_report(records: DataFrame) -> DataFrame:
    """Error answers per message, with their ids and those still unresolved.

    An id is unresolved when its kept record (see ``latest_fetch_records``)
    is itself an error.
    """
    c = classify_records(records).filter("is_error")
    errors = c.select("imdb_id", top_level_string(parse(F.col("raw")), "Error").alias("error"))
    latest = latest_fetch_records(records).select(
        "imdb_id", F.col("is_error").alias("_unresolved"))
    flagged = errors.join(latest, "imdb_id", "left")
    return flagged.groupBy("error").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("imdb_id").alias("n_ids"),
        F.countDistinct(F.when(F.col("_unresolved"), F.col("imdb_id"))).alias("n_unresolved"))


def fetch_activity_daily(records: DataFrame) -> DataFrame:
    """Stored records per UTC day: successes, errors, unreadable lines, refetches.

    A row is a refetch when its id has a row with an earlier ``fetched_at``.
    The first fetch time per id is a partial aggregate joined back, which
    adaptive execution splits when one id holds many rows.
    """
    c = classify_records(records)
    first = records.groupBy("imdb_id").agg(F.min("fetched_at").alias("_first"))
    rows = c.join(first, "imdb_id", "inner")
    return rows.groupBy(utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_object") & ~F.col("is_error")).cast("bigint").alias("n_success"),
        F.count_if(F.col("is_error")).cast("bigint").alias("n_error"),
        F.count_if(~F.col("is_object")).cast("bigint").alias("n_invalid"),
        F.count_if(F.col("fetched_at") > F.col("_first")).cast("bigint").alias("n_refetch"))
