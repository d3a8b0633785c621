"""Properties that must hold on any input: partitioning, order, ranges, idempotence."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from cinerank.operators import responses as rs
from cinerank.operators import vectors as vec
from cinerank.operators.retrieval import top_k_similar
from cinerank.plans.ltr import ltr_table
from cinerank.sources.tables import Tables
from tests.compare import rows_of


def test_retrieval_does_not_depend_on_partitioning(spark, small_dir):
    t = Tables(spark, small_dir)
    movies = vec.build_vector_table(t.movie_vectors)
    queries = t.query_vectors.select("text", "embedding")
    one = top_k_similar(queries.coalesce(1), movies.coalesce(1), 7, key="text")
    many = top_k_similar(queries.repartition(5), movies.repartition(9), 7, key="text", block_rows=50)
    cols = ["text", "imdb_id", "rank"]
    assert rows_of(one.select(cols).collect()) == rows_of(many.select(cols).collect())


def test_outcomes_do_not_depend_on_partitioning(spark, small_dir):
    log = Tables(spark, small_dir).search_responses
    a = rs.pick_response(log.coalesce(1)).collect()
    b = rs.pick_response(log.repartition(11, "attempt")).collect()
    assert rows_of(a) == rows_of(b)


def test_grades_never_rise_as_relevance_falls(spark, small_dir):
    ltr = ltr_table(spark, small_dir)
    w = Window.partitionBy("query_id").orderBy(F.desc("rel_score"), F.asc("imdb_id"))
    rises = ltr.withColumn("_prev", F.lag("label").over(w)).filter(F.col("label") > F.col("_prev"))
    assert rises.isEmpty()
    assert ltr.filter((F.col("label") < 0) | (F.col("label") > 4)).isEmpty()


def test_upserts_are_idempotent_and_compose_in_time_order(spark, small_dir):
    t = Tables(spark, small_dir)
    base = vec.build_vector_table(t.movie_vectors)
    updates = t.vector_updates
    once = vec.upsert_vectors(base, updates)
    want = rows_of(once.collect())
    assert rows_of(vec.upsert_vectors(once, updates).collect()) == want
    cut = updates.select(F.percentile_approx("updated_at", 0.5)).first()[0]
    older = updates.filter(F.col("updated_at") < F.lit(cut))
    newer = updates.filter(F.col("updated_at") >= F.lit(cut))
    assert not older.isEmpty() and not newer.isEmpty()
    assert rows_of(vec.upsert_vectors(vec.upsert_vectors(base, older), newer).collect()) == want


def test_time_buckets_ignore_the_session_time_zone(spark, small_dir):
    from cinerank.operators import searchlog as sl

    log = Tables(spark, small_dir).search_responses
    want_hours = rows_of(sl.search_volume_hourly(log).collect())
    want_days = rows_of(sl.search_query_volume(log).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert rows_of(sl.search_volume_hourly(log).collect()) == want_hours
        assert rows_of(sl.search_query_volume(log).collect()) == want_days
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
