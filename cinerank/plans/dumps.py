"""The catalog from files as they arrive: downloaded dumps and a log of fetched answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.json import is_json_object
from cinerank.operators.catalog import build_catalog
from cinerank.operators.records import enrich_catalog
from cinerank.session import accept_repeated_keys
from cinerank.sources.files import scan_ndjson, scan_tsv, write_stage

TITLE_COLUMNS = {"tconst": "string", "titleType": "string", "primaryTitle": "string", "startYear": "int",
                 "genres": "string"}
RATING_COLUMNS = {"tconst": "string", "averageRating": "double", "numVotes": "bigint"}
RECORD_SCHEMA = "imdb_id STRING, fetched_at TIMESTAMP, raw STRING"


def catalog_from_files(spark: SparkSession, titles: str, ratings: str, answers: str) -> DataFrame:
    """The enriched catalog of two TSV dumps and a JSON-lines log of metadata answers.

    Each path names a file or a folder of files, gzipped or not.  Lines of the
    log that cannot be used (cut short, no JSON object, no id, or an answer that is
    no JSON object) are stored in ``fetch_lines_quarantine`` and never stop the
    job.  The stored catalog and enriched tables are replaced.  A missing id or
    number in a dump is null, and such titles drop out of the catalog.
    """
    accept_repeated_keys(spark)
    catalog = write_stage(build_catalog(scan_tsv(spark, titles, TITLE_COLUMNS),
                                        scan_tsv(spark, ratings, RATING_COLUMNS)), "catalog")
    lines = scan_ndjson(spark, answers, RECORD_SCHEMA, unreadable="line")
    usable = F.col("line").isNull() & F.col("imdb_id").isNotNull() & is_json_object(F.col("raw"))
    write_stage(lines.filter(~usable), "fetch_lines_quarantine")
    return write_stage(enrich_catalog(catalog, lines.filter(usable).drop("line")), "enriched")
