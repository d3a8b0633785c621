"""Jobs of the labelling stage: features, queries, vectors, candidates, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import ann
from cinerank.operators import candidates as cand_ops
from cinerank.operators import features as fe
from cinerank.operators import labels as lab
from cinerank.operators import querygen
from cinerank.operators import records as rec_ops
from cinerank.operators import vectors as vec
from cinerank.plans.catalog import catalog_table, enriched_table, stored_enriched
from cinerank.sources.files import input_stage, latest_stage, stored_stage, write_stage
from cinerank.sources.tables import Tables

K_CANDIDATES = 100
K_SIMILAR = 10
N_GRADES = 5
N_TOP_GENRES = 15


def movie_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie document text and numeric features."""
    return fe.movie_features(enriched_table(spark, root))


def explode_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per genre of each enriched movie."""
    return fe.explode_genres(enriched_table(spark, root))


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Enriched movies per genre."""
    return fe.genre_counts(fe.explode_genres(enriched_table(spark, root)))


def _top_genres(enriched: DataFrame) -> DataFrame:
    return fe.top_genres(fe.genre_counts(fe.explode_genres(enriched)), N_TOP_GENRES)


def top_genres(spark: SparkSession, root: str) -> DataFrame:
    """The 15 most frequent genres, ranked."""
    return _top_genres(enriched_table(spark, root))


def year_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest release year of the enriched catalog."""
    return fe.year_range(enriched_table(spark, root))


def distinct_decades(spark: SparkSession, root: str) -> DataFrame:
    """Decades of the enriched catalog."""
    return fe.distinct_decades(enriched_table(spark, root))


def genre_slots(spark: SparkSession, root: str) -> DataFrame:
    """Eleven positional genre fields per enriched movie."""
    return fe.genre_slots(enriched_table(spark, root))


def _queries(enriched: DataFrame) -> DataFrame:
    return querygen.synthetic_queries(_top_genres(enriched), fe.distinct_decades(enriched))


def stored_queries(spark: SparkSession, root: str) -> DataFrame:
    """The synthetic queries of ``root``, stored once."""
    return stored_stage(spark, root, "queries", lambda: _queries(stored_enriched(spark, root)))


def synthetic_queries(spark: SparkSession, root: str) -> DataFrame:
    """Templated search queries with stable ids."""
    return _queries(enriched_table(spark, root))


def vector_table(spark: SparkSession, root: str) -> DataFrame:
    """The validated vector collection of ``root`` (not stored)."""
    return vec.build_vector_table(Tables(spark, root).movie_vectors)


def build_vector_table(spark: SparkSession, root: str) -> DataFrame:
    """Store the vector collection and quarantine rejected rows with reasons."""
    mv = Tables(spark, root).movie_vectors
    write_stage(vec.rejected_vectors(mv), "vectors_rejected")
    return write_stage(vec.build_vector_table(mv), "vectors")


def check_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Counts of missing, orphaned and unusable vectors against the catalog."""
    return vec.check_embeddings(enriched_table(spark, root), Tables(spark, root).movie_vectors)


def normalize_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length vectors of the collection."""
    return vec.normalize_vectors(vector_table(spark, root))


def cosine_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every synthetic query against every usable movie vector."""
    enriched = stored_enriched(spark, root)
    return cand_ops.synthetic_cosine_scores(
        stored_queries(spark, root), Tables(spark, root).query_vectors, enriched, vector_table(spark, root))


def _candidates(spark: SparkSession, root: str, enriched: DataFrame, queries: DataFrame,
                vectors: DataFrame) -> DataFrame:
    return cand_ops.retrieve_candidates(queries, Tables(spark, root).query_vectors, enriched,
                                        vectors, K_CANDIDATES)


def retrieve_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Exact top-100 movies per synthetic query, stored as the candidates table."""
    cands = _candidates(spark, root, stored_enriched(spark, root), stored_queries(spark, root),
                        vector_table(spark, root))
    return write_stage(cands, "candidates")


def _labelled(candidates: DataFrame, queries: DataFrame) -> DataFrame:
    with_emphasis = candidates.join(queries.select("query_id", "emphasis"), "query_id", "inner")
    scored = lab.relevance_scores(with_emphasis)
    return lab.grade_labels(scored, N_GRADES).drop("emphasis")


def movie_index(spark: SparkSession, root: str) -> ann.IvfIndex:
    """The search index over the enriched movies' vectors, built once and stored by list.

    Vectors of zeros have no direction and are in it too: their cosine with anything is 0.
    """
    stage = input_stage(spark, root, "movie-index")
    return ann.load_ivf(spark, stage) or ann.build_ivf(
        cand_ops.usable_movies(stored_enriched(spark, root), vector_table(spark, root))).save(stage)


def approx_retrieve_candidates(spark: SparkSession, root: str) -> DataFrame:
    """About the top-100 movies per synthetic query from the stored index.

    Same queries, movies and columns as ``retrieve_candidates``; each
    returned similarity is exact, and a neighbour is missed only when it
    sits in a list the query did not probe.
    """
    enriched, queries = stored_enriched(spark, root), stored_queries(spark, root)
    qv = cand_ops.query_vectors_for(queries, Tables(spark, root).query_vectors)
    return cand_ops.attach_features(ann.ivf_top_k(qv, movie_index(spark, root), K_CANDIDATES), queries, enriched)


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """About the ten movies most similar to every enriched movie, by vector: a 'more like this' list."""
    index = movie_index(spark, root)
    usable = index.movies.filter(F.exists("embedding", lambda x: x != 0))
    sizes = index.sizes.copy()
    for r in index.movies.filter(~F.exists("embedding", lambda x: x != 0)).groupBy("list").count().collect():
        sizes[r["list"]] -= r["count"]
    pairs = ann.similar_pairs(ann.IvfIndex(index.centroids, sizes, usable), K_SIMILAR)
    titles = stored_enriched(spark, root).select(F.col("imdb_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return pairs.join(titles, "similar_id").select("imdb_id", "similar_id", "similar_title", "similarity")


def relevance_labels(spark: SparkSession, root: str) -> DataFrame:
    """Relevance score and grade of every retrieved candidate."""
    enriched, queries = stored_enriched(spark, root), stored_queries(spark, root)
    cands = _candidates(spark, root, enriched, queries, vector_table(spark, root))
    return _labelled(cands, queries).select("query_id", "imdb_id", "rel_score", "label")


def build_ltr_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The whole labelling chain, storing each stage table on the way.

    Catalog, enriched catalog, vector collection, queries and candidates are
    written and read back, so each later stage starts from stored data.
    """
    t = Tables(spark, root)
    stage = lambda df, name: write_stage(df, input_stage(spark, root, name))
    catalog = write_stage(catalog_table(spark, root), "catalog")
    enriched = stage(rec_ops.enrich_catalog(catalog, t.fetch_records), "enriched")
    vectors = write_stage(vec.build_vector_table(t.movie_vectors), "vectors")
    queries = stage(_queries(enriched), "queries")
    cands = write_stage(_candidates(spark, root, enriched, queries, vectors), "candidates")
    return stage(_labelled(cands, queries), "ltr")


def ltr_table(spark: SparkSession, root: str) -> DataFrame:
    """The labelled table of ``root`` as stored, or built if it is missing or the input has changed."""
    found = latest_stage(spark, input_stage(spark, root, "ltr"))
    return spark.read.parquet(found) if found else build_ltr_dataset(spark, root)


def candidate_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often each usable movie is retrieved, how it is graded and its best sim."""
    enriched = stored_enriched(spark, root)
    usable = vector_table(spark, root).join(enriched.select("imdb_id"), "imdb_id", "left_semi")
    ltr = ltr_table(spark, root)
    per_movie = ltr.groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("n_queries"), F.avg("label").alias("avg_label"),
        F.max("sim_embedding").alias("max_sim"))
    return usable.select("imdb_id").join(per_movie, "imdb_id", "left").select(
        "imdb_id", F.coalesce("n_queries", F.lit(0)).cast("bigint").alias("n_queries"),
        "avg_label", "max_sim")
