"""Declared schemas of the input tables and a reader for a folder of them.

Every source gets an explicit schema, so Spark never runs an inference
pass and a changed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.session import accept_repeated_keys

SCHEMAS: dict[str, str] = {
    # Title dump: one row per title.
    "title_basics": (
        "tconst STRING, titleType STRING, primaryTitle STRING, originalTitle STRING, "
        "isAdult INT, startYear INT, endYear INT, runtimeMinutes STRING, genres STRING"),
    # Ratings dump: one row per rated title.
    "title_ratings": "tconst STRING, averageRating DOUBLE, numVotes BIGINT",
    # Append-only log of metadata responses, one JSON body per line.
    "fetch_records": "imdb_id STRING, fetched_at TIMESTAMP, raw STRING",
    # Fetch checkpoint, one id per line as written.
    "processed_ids": "line STRING",
    # Stored movie vectors and a batch of updates to them.
    "movie_vectors": "imdb_id STRING, title STRING, embedding ARRAY<FLOAT>",
    "vector_updates": (
        "imdb_id STRING, title STRING, embedding ARRAY<FLOAT>, updated_at TIMESTAMP"),
    # Vectors of query texts, from the same encoder as the movie vectors.
    "query_vectors": "text STRING, embedding ARRAY<FLOAT>",
    # Log of search attempts against the title-search endpoints.
    "search_responses": (
        "request_id STRING, query_text STRING, attempt INT, status INT, "
        "received_at TIMESTAMP, logged_at TIMESTAMP, body STRING"),
    # Model registry: versions with their parameters and metrics, and aliases.
    "model_versions": (
        "model_name STRING, version INT, max_depth INT, n_estimators INT, "
        "learning_rate DOUBLE, nDCG5 DOUBLE, nDCG10 DOUBLE, nDCG15 DOUBLE, "
        "created_at TIMESTAMP"),
    "model_aliases": "model_name STRING, alias STRING, version INT",
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in folder ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    accept_repeated_keys(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the input tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
