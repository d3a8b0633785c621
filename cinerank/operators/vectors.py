"""The keyed vector collection: validation, checks, normalization and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.vectors import EPS, l2_norm, valid_vector

DIM = 384
VECTOR_COLUMNS = ["imdb_id", "title", "embedding"]


def vector_status(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """Per id: the single distinct valid row, or why the id is rejected.

    Valid rows of one id are reduced to their smallest and largest
    ``(title, embedding)``; the id is accepted when both are equal, which is
    exactly "one distinct valid row".  Both are partial aggregates, so an id
    with many copies is combined map-side.
    """
    v = vectors.withColumn("_valid", valid_vector(F.col("embedding"), dim))
    row = F.when(F.col("_valid"), F.struct("title", "embedding"))
    per_id = v.groupBy("imdb_id").agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("embedding").isNull()).alias("n_null"),
        F.count_if(F.col("embedding").isNotNull() & (F.size("embedding") != dim)).alias("n_bad_size"))
    status = (F.when(F.col("_lo").isNull(), "invalid")
              .when(F.col("_lo") != F.col("_hi"), "conflict").otherwise("ok"))
    return per_id.select("imdb_id", status.alias("status"), "_lo", "n_rows", "n_null", "n_bad_size")


def build_vector_table(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """One row per id with exactly one distinct valid vector of size ``dim``."""
    s = vector_status(vectors, dim).filter(F.col("status") == "ok")
    return s.select("imdb_id", F.col("_lo.title").alias("title"),
                    F.col("_lo.embedding").alias("embedding"))


def rejected_vectors(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """Input rows of rejected ids, each with the reason, for quarantine."""
    status = vector_status(vectors, dim).filter(F.col("status") != "ok").select("imdb_id", "status")
    v = vectors.withColumn("_valid", valid_vector(F.col("embedding"), dim))
    reason = (F.when(F.col("embedding").isNull(), "null")
              .when(F.size("embedding") != dim, "bad_size")
              .when(~F.col("_valid"), "non_finite")
              .otherwise(F.col("status")))
    return v.join(status, "imdb_id", "inner").select(*VECTOR_COLUMNS, reason.alias("reason"))


def check_embeddings(movies: DataFrame, vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """One row of counts: missing, orphaned, unusable and conflicting vectors.

    Movies and per-id vector summaries meet in one full outer join on the
    key, and one aggregation produces every count.
    """
    per_id = vector_status(vectors, dim).withColumn("_v", F.lit(True))
    m = movies.select("imdb_id").distinct().withColumn("_m", F.lit(True))
    both = m.join(per_id, "imdb_id", "full_outer")
    is_m, is_v = F.col("_m").isNotNull(), F.col("_v").isNotNull()
    return both.agg(
        F.count_if(is_m).cast("bigint").alias("n_movies"),
        F.count_if(is_v).cast("bigint").alias("n_vector_ids"),
        F.count_if(is_m & (F.col("status") == "ok")).cast("bigint").alias("n_usable"),
        F.count_if(is_m & ~is_v).cast("bigint").alias("n_missing"),
        F.count_if(is_v & ~is_m).cast("bigint").alias("n_orphan"),
        F.coalesce(F.sum("n_bad_size"), F.lit(0)).cast("bigint").alias("n_bad_size"),
        F.coalesce(F.sum("n_null"), F.lit(0)).cast("bigint").alias("n_null"),
        F.count_if(F.col("status") == "conflict").cast("bigint").alias("n_conflict"))


def normalize_vectors(table: DataFrame, col: str = "embedding", eps: float = EPS) -> DataFrame:
    """Unit vectors ``v / (|v| + eps)`` in double; a zero vector stays zero."""
    with_norm = table.withColumn("norm", l2_norm(F.col(col)))
    unit = F.transform(col, lambda x: x.cast("double") / (F.col("norm") + F.lit(eps)))
    return with_norm.select("imdb_id", unit.alias("unit"), "norm")


def winning_update() -> F.Column:
    """Aggregate choosing an id's update: latest ``updated_at``, then the
    smallest title, then the smallest embedding."""
    order = F.struct(F.negative(F.unix_micros("updated_at")), F.col("title"), F.col("embedding"))
    return F.min_by(F.struct("title", "embedding"), order)


def upsert_vectors(current: DataFrame, updates: DataFrame, dim: int = DIM) -> DataFrame:
    """Insert new ids and replace existing ones with their winning update.

    Per id the update with the latest ``updated_at`` wins; ties go to the
    smallest title, then the smallest embedding.  Updates of the wrong size
    or with non-finite values are ignored (see ``rejected_updates``).  The
    result depends only on the set of updates, so applying a batch twice,
    or in pieces, gives the same table.
    """
    ok = updates.filter(valid_vector(F.col("embedding"), dim))
    win = ok.groupBy("imdb_id").agg(winning_update().alias("w"))
    winners = win.select("imdb_id", "w.title", "w.embedding")
    kept = current.select(VECTOR_COLUMNS).join(winners.select("imdb_id"), "imdb_id", "left_anti")
    return kept.unionByName(winners)


def rejected_updates(updates: DataFrame, dim: int = DIM) -> DataFrame:
    """Updates that cannot be applied: wrong size or non-finite values."""
    return updates.filter(~valid_vector(F.col("embedding"), dim))
