"""The IVF search against exact search on the same vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cinerank.operators import ann
from cinerank.operators.ann import build_ivf, ivf_top_k, least_compared, similar_pairs
from cinerank.operators.retrieval import top_k_similar
from cinerank.operators.vectors import build_vector_table
from cinerank.sources.tables import Tables


def test_ivf_recall_and_exact_scores(spark, mid_dir):
    t = Tables(spark, mid_dir)
    movies = build_vector_table(t.movie_vectors).persist()
    queries = t.query_vectors.select(F.col("text"), "embedding")
    n = movies.count()
    index = build_ivf(movies, n_lists=12, seed=1)
    k = 10
    approx = ivf_top_k(queries, index, k, key="text").persist()
    assert 20 * k < 2 * n  # the default budget probes only part of the lists
    exact = top_k_similar(queries, movies, k, key="text").persist()
    assert approx.groupBy("text", "imdb_id").count().filter("count > 1").isEmpty()
    assert approx.groupBy("text").count().filter(F.col("count") > k).isEmpty()
    both = exact.alias("e").join(approx.alias("a"), ["text", "imdb_id"])
    assert both.filter(F.abs(F.col("e.sim") - F.col("a.sim")) > 1e-9).isEmpty()
    per_query = exact.groupBy("text").agg(F.count(F.lit(1)).alias("n")).join(
        both.groupBy("text").agg(F.count(F.lit(1)).alias("hit")), "text", "left")
    recall = per_query.select((F.coalesce("hit", F.lit(0)) / F.col("n")).alias("r"))
    avg, low = recall.agg(F.avg("r"), F.min("r")).first()
    assert avg >= 0.9 and low >= 0.5


def test_ivf_probing_everything_is_exact(spark, small_dir):
    t = Tables(spark, small_dir)
    movies = build_vector_table(t.movie_vectors)
    queries = t.query_vectors.select("text", "embedding")
    index = build_ivf(movies, n_lists=4, seed=0)
    got = ivf_top_k(queries, index, 5, key="text", min_candidates=10 ** 9)
    want = top_k_similar(queries, movies, 5, key="text")
    cols = ["text", "imdb_id", "rank"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_stored_index_gives_the_same_results(spark, small_dir):
    movies = build_vector_table(Tables(spark, small_dir).movie_vectors)
    queries = Tables(spark, small_dir).query_vectors.select("text", "embedding").limit(50)
    index = build_ivf(movies, n_lists=6)
    stored = index.save("test-index")
    found, expected = (sorted(ivf_top_k(queries, i, 5, key="text", min_candidates=20).select("text", "imdb_id", "rank")
                              .collect()) for i in (stored, index))
    assert found == expected and "PartitionFilters: [isnotnull(list" in stored.movies.filter(
        "list = 1")._jdf.queryExecution().toString()


def test_every_movie_finds_its_neighbours(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(ann, "BLOCK_ROWS", 30)
    movies = build_vector_table(Tables(spark, mid_dir).movie_vectors).filter(F.exists("embedding", lambda x: x != 0))
    rows = movies.select("imdb_id", "embedding").collect()
    ids = np.array([r["imdb_id"] for r in rows])
    unit = np.array([r["embedding"] for r in rows], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scores = unit @ unit.T
    np.fill_diagonal(scores, -1)
    place = {i: n for n, i in enumerate(ids)}
    index = build_ivf(movies)
    for least, recall in ((10 ** 9, 1.0), (len(ids) // 2, 0.9)):
        pairs = similar_pairs(index, 10, min_candidates=least).collect()
        assert len({(r["imdb_id"], r["similar_id"]) for r in pairs}) == len(pairs) == 10 * len(ids)
        assert all(abs(scores[place[r["imdb_id"]], place[r["similar_id"]]] - r["similarity"]) < 1e-6 for r in pairs)
        tenth = np.sort(scores, axis=1)[:, -10]
        hits = sum(r["similarity"] >= tenth[place[r["imdb_id"]]] - 1e-6 for r in pairs)
        assert hits / len(pairs) >= recall


def test_centroids_come_from_a_bounded_number_of_ready_unit_vectors(spark, mid_dir, monkeypatch):
    seen = []

    class Recorder(ann.KMeans):
        def fit(self, dataset, params=None):
            seen.append((dataset.count(), dataset._jdf.queryExecution().optimizedPlan().toString()))
            return super().fit(dataset, params)

    monkeypatch.setattr(ann, "KMeans", Recorder)
    monkeypatch.setattr(ann, "TRAINING_ROWS", 100, raising=False)
    movies = build_vector_table(Tables(spark, mid_dir).movie_vectors)
    movies = movies.crossJoin(spark.range(3)).selectExpr("concat(imdb_id, '-', id) as imdb_id", "embedding")
    index = build_ivf(movies, n_lists=4)
    (rows, plan), = seen
    assert 100 < rows < 300 and index.sizes.sum() == index.movies.count() == movies.count() > 400
    assert "aggregate(" not in plan  # the norm would be computed for each value of a vector


def test_work_for_each_movie_does_not_grow_with_large_tables():
    assert least_compared(1_000, 10) == 500 and least_compared(20_000, 10) == int(20_000 ** 0.75)
    assert least_compared(10 ** 6, 10) == least_compared(10 ** 8, 10) < 5_000
