"""Candidate retrieval for synthetic queries, with catalog features attached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.retrieval import cosine_scores, top_k_similar

CANDIDATE_COLUMNS = ["query_id", "query_text", "imdb_id", "title", "sim_embedding",
                     "imdb_rating", "imdb_votes_log", "year", "genres"]


def query_vectors_for(queries: DataFrame, query_vectors: DataFrame) -> DataFrame:
    """Synthetic queries whose text has a stored vector (exact text match)."""
    return queries.join(query_vectors.select(F.col("text").alias("query_text"), "embedding"),
                        "query_text", "inner").select("query_id", "embedding")


def usable_movies(movies: DataFrame, vector_table: DataFrame) -> DataFrame:
    """Vectors of the given movies (``imdb_id`` rows) that have one."""
    return vector_table.join(movies.select("imdb_id"), "imdb_id", "left_semi").select(
        "imdb_id", "embedding")


def synthetic_cosine_scores(queries, query_vectors, enriched, vector_table, dim=384) -> DataFrame:
    """Every synthetic query scored against every usable movie."""
    return cosine_scores(query_vectors_for(queries, query_vectors),
                         usable_movies(enriched, vector_table), "query_id", dim)


def attach_features(pairs: DataFrame, queries: DataFrame, enriched: DataFrame) -> DataFrame:
    """Candidate rows from (query_id, imdb_id, sim) pairs.

    Catalog columns are attached only to the winning pairs, after ranking.
    """
    feats = enriched.select("imdb_id", "title", "imdb_rating",
                            F.log1p(F.col("imdb_votes").cast("double")).alias("imdb_votes_log"),
                            "year", "genres")
    joined = (pairs.join(queries.select("query_id", "query_text"), "query_id", "inner")
              .join(feats, "imdb_id", "inner"))
    return joined.select(*[F.col("sim").alias("sim_embedding") if c == "sim_embedding" else F.col(c)
                           for c in CANDIDATE_COLUMNS])


def retrieve_candidates(queries, query_vectors, enriched, vector_table, k: int = 100,
                        dim: int = 384) -> DataFrame:
    """Exact cosine top-k movies per synthetic query, with features.

    No genre or decade filter applies: retrieval uses the query text only.
    """
    top = top_k_similar(query_vectors_for(queries, query_vectors),
                        usable_movies(enriched, vector_table), k, "query_id", dim)
    return attach_features(top, queries, enriched)
