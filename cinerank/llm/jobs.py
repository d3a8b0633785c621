"""Corpus jobs over a folder of tables, each ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (filter_audit, fingerprints, html, jaccard, licenses, neighbours, packing, phrases, pieces,
                          quality, suffixes)
from cinerank.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return html.extract_main_text(_table(spark, folder, "pages"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and statements in every document of ``documents``."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``documents`` placed in training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document of ``documents`` and of an edited copy."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document of ``documents`` and whether it is kept."""
    scored = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "lang", "perplexity", "threshold", "keep")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents of ``documents``."""
    return jaccard.near_duplicate_groups(_table(spark, folder, "documents"))


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``documents`` without repeated byte strings."""
    return suffixes.remove_repeated_strings(_table(spark, folder, "documents")).drop("kept", "carried")


def phrase_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``documents`` without passages of earlier ones."""
    return phrases.remove_repeated_passages(_table(spark, folder, "documents")).drop("kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest vectors of every fiftieth vector of ``embeddings``."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Three best segmentations of every document of ``documents``, without the ids themselves."""
    found = pieces.encode_best(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "rank", "score", F.size("ids").alias("n_pieces"), "ids_crc32", "exact")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from ``documents`` in every order, by language."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
