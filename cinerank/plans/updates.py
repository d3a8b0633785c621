"""Jobs that look ahead to waiting vector updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import candidates as cand_ops
from cinerank.operators import vectors as vec
from cinerank.operators.features import document_text
from cinerank.operators.retrieval import cosine_scores, top_k_similar
from cinerank.plans.catalog import stored_enriched
from cinerank.plans.ltr import K_CANDIDATES, stored_queries
from cinerank.sources.files import write_stage
from cinerank.sources.tables import Tables


def changed_lists(queries: DataFrame, before: DataFrame, after: DataFrame, k: int) -> DataFrame:
    """Each query's top-k list under two versions of the movie vectors, movie by movie.

    Returns ``query_id``, ``imdb_id``, ``change`` (kept, entered or left),
    ``sim_before`` and ``sim_after``.  A similarity is given even where the
    movie misses that list, and null where it has no vector.  Movies whose
    vector is the same have one similarity, so only changed ones are scored
    besides the two searches.
    """
    old, new = (top_k_similar(queries, movies, k).select("query_id", "imdb_id", F.col("sim").alias(name))
                for movies, name in ((before, "old"), (after, "new")))
    pairs = write_stage(old.join(new, ["query_id", "imdb_id"], "full_outer"), "candidate-pairs")
    both = before.select("imdb_id", F.col("embedding").alias("was")).join(
        after.select("imdb_id", F.col("embedding").alias("now")), "imdb_id", "full_outer")
    changed = write_stage(both.filter(~F.col("was").eqNullSafe(F.col("now")))
                          .join(pairs.select("imdb_id").distinct(), "imdb_id", "left_semi"), "changed-vectors")
    sims = lambda vector, name: cosine_scores(queries, changed.select("imdb_id", F.col(vector).alias("embedding"))
                                              .filter("embedding is not null")).withColumnRenamed("sim", name)
    known = (pairs.join(changed.select("imdb_id", F.lit(True).alias("moved")), "imdb_id", "left")
             .join(sims("was", "was_sim"), ["query_id", "imdb_id"], "left")
             .join(sims("now", "now_sim"), ["query_id", "imdb_id"], "left"))
    same = F.when(F.col("moved").isNull(), F.coalesce("old", "new"))
    change = F.when(F.col("old").isNull(), "entered").when(F.col("new").isNull(), "left").otherwise("kept")
    return known.select("query_id", "imdb_id", change.alias("change"), F.coalesce("old", same, "was_sim").alias("sim_before"),
                        F.coalesce("new", same, "now_sim").alias("sim_after"))


def candidate_changes(spark: SparkSession, root: str) -> DataFrame:
    """How the waiting updates would change each synthetic query's candidates.  Nothing stored is changed."""
    t, enriched = Tables(spark, root), stored_enriched(spark, root)
    current = vec.build_vector_table(t.movie_vectors)
    updated = vec.upsert_vectors(current, t.vector_updates)
    return changed_lists(cand_ops.query_vectors_for(stored_queries(spark, root), t.query_vectors),
                         cand_ops.usable_movies(enriched, current), cand_ops.usable_movies(enriched, updated), K_CANDIDATES)


def pending_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Enriched movies with a text but no vector, stored or waiting: what the encoder has to do next."""
    t = Tables(spark, root)
    known = vec.upsert_vectors(vec.build_vector_table(t.movie_vectors), t.vector_updates)
    texts = stored_enriched(spark, root).select("imdb_id", document_text(F.col("title"), F.col("Plot")).alias("full_sentence"))
    return texts.filter("full_sentence is not null").join(known.select("imdb_id"), "imdb_id", "left_anti")
