"""Jobs that encode catalog documents and search texts into vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import embedding as emb
from cinerank.operators.features import document_text
from cinerank.plans.catalog import enriched_table
from cinerank.plans.ltr import stored_queries
from cinerank.plans.vectors import search_texts
from cinerank.sources.tables import Tables


def embed_catalog(spark: SparkSession, root: str, factory=None,
                  batch_size: int = emb.DEFAULT_BATCH) -> DataFrame:
    """Vector of every enriched movie's document text (title, '. ', plot).

    ``factory`` builds the sentence encoder on the executors; the default is
    the offline hashing encoder.  Movies without a plot have no document
    text and get a null vector, which retrieval skips.
    """
    docs = enriched_table(spark, root).select(
        "imdb_id", "title", document_text(F.col("title"), F.col("Plot")).alias("full_sentence"))
    return emb.embed_text(docs, "full_sentence", factory, batch_size)


def embed_queries(spark: SparkSession, root: str, factory=None,
                  batch_size: int = emb.DEFAULT_BATCH) -> DataFrame:
    """Vector of every distinct text that users typed or a synthetic query has, by the same encoder.

    Typed texts are trimmed with case kept, as the vector lookup of the search
    job expects.
    """
    typed = search_texts(Tables(spark, root).search_responses)
    synthetic = stored_queries(spark, root).select(F.col("query_text").alias("text"))
    return embed_texts(typed.unionByName(synthetic).distinct(), factory, batch_size)


def embed_texts(texts: DataFrame, factory=None, batch_size: int = emb.DEFAULT_BATCH) -> DataFrame:
    """Vector of each ``text`` row (for example synthetic query texts)."""
    return emb.embed_text(texts.select("text"), "text", factory, batch_size)
