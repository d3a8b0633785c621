"""Small worked cases with exact expected values, one per rule."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cinerank.operators import catalog as cat
from cinerank.operators import features as fe
from cinerank.operators import labels as lab
from cinerank.operators import querygen
from cinerank.operators import registry as reg
from cinerank.operators import responses as rs
from cinerank.operators.titles import TITLE_FIELDS, title_record
from cinerank.operators import vectors as vec


def test_catalog_rules(spark):
    basics = spark.createDataFrame([
        ("tt1", "movie", "Alpha", 1999, "Action,Sci-Fi"),
        ("tt2", "movie", '"Open quote', None, None),
        ("tt3", "movie", "Gamma", 2000, "Drama"),
        ("tt4", "tvSeries", "Delta", 2010, "Comedy"),
        ("tt5", "movie", "Epsilon", 2011, "Drama"),
    ], "tconst string, titleType string, primaryTitle string, startYear int, genres string")
    ratings = spark.createDataFrame([("tt1", 7.0, 1000), ("tt2", 6.0, 5000), ("tt3", 8.0, 999),
                                     ("tt4", 9.0, 9000)], "tconst string, averageRating double, numVotes bigint")
    got = {r["imdb_id"]: r for r in cat.build_catalog(basics, ratings).collect()}
    assert sorted(got) == ["tt1", "tt2"]
    assert got["tt2"]["title"] == '"Open quote' and got["tt2"]["year"] is None


def test_features(spark):
    df = spark.createDataFrame([("Alpha", None, 0, 1999, "añ😀")],
                               "title string, nothing string, votes bigint, year int, plot string")
    row = df.select(fe.document_text(F.col("title"), F.col("nothing")).alias("doc"),
                    F.log1p(F.col("votes").cast("double")).alias("lv"),
                    (F.lit(2025) - F.col("year")).alias("age"),
                    F.length("plot").alias("len")).first()
    assert row["doc"] is None and row["lv"] == 0 and row["age"] == 26 and row["len"] == 3
    years = spark.createDataFrame([(1990,), (2000,), (2010,), (None,)], "year int")
    z = [r["year_norm"] for r in fe.standardize(years).orderBy(F.asc_nulls_last("year")).collect()]
    assert z[:3] == pytest.approx([-1.0, 0.0, 1.0]) and z[3] is None
    dec = spark.createDataFrame([(1999,), (2000,), (2009,), (None,)], "year int")
    assert [r[0] for r in fe.distinct_decades(dec).collect()] == [1990, 2000]
    flags = spark.createDataFrame([("Action,Drama",), ("Live-Action",), ("action",), (None,)], "g string")
    assert [r[0] for r in flags.select(fe.genre_flag(F.col("g"))).collect()] == [1, 1, 0, None]
    genres = spark.createDataFrame([("m1", "Action, Drama,,")], "imdb_id string, genres string")
    assert [r["genre"] for r in fe.explode_genres(genres).collect()] == ["Action", "Drama"]


def test_normalize_and_relevance(spark):
    vs = spark.createDataFrame([("a", [3.0, 4.0]), ("b", [0.0, 0.0])], "imdb_id string, embedding array<float>")
    got = {r["imdb_id"]: r["unit"] for r in vec.normalize_vectors(vs).collect()}
    assert got["a"] == pytest.approx([0.6, 0.8]) and got["b"] == [0.0, 0.0]
    c = spark.createDataFrame([(e, 0.5, 8.0, 9.0) for e in ("rating", "popularity", "neutral")],
                              "emphasis string, sim_embedding double, imdb_rating double, imdb_votes_log double")
    got = {r["emphasis"]: r["rel_score"] for r in lab.relevance_scores(c).collect()}
    assert got["rating"] == pytest.approx(0.64) and got["popularity"] == pytest.approx(0.61)
    assert got["neutral"] == pytest.approx(0.70)


def test_synthetic_query_ids(spark):
    top = spark.createDataFrame([(1, "Drama"), (2, "Action")], "genre_rank int, genre string")
    dec = spark.createDataFrame([(1990,), (2000,)], "decade int")
    q = {r["query_id"]: r["query_text"] for r in querygen.synthetic_queries(top, dec).collect()}
    assert len(q) == 22
    assert q[1] == "best drama movies" and q[8] == "popular action movies"
    assert q[9] == "best drama movies from the 1990s" and q[16] == "popular action movies from the 2000s"
    assert q[17] == "feel good drama movies" and q[22] == "family friendly action movies"


@pytest.mark.parametrize("n, labels", [
    (3, [4, 3, 2]),
    (7, [4, 3, 2, 1, 0, 0, 0]),
    (12, [4, 4, 3, 3, 2, 2, 1, 1, 0, 0, 0, 0]),
    (100, [g for g in (4, 3, 2, 1, 0) for _ in range(20)]),
])
def test_grade_labels(spark, n, labels):
    df = spark.createDataFrame([(1, f"m{i:03d}", float(n - i)) for i in range(n)],
                               "query_id int, imdb_id string, rel_score double")
    got = [r["label"] for r in lab.grade_labels(df).orderBy(F.desc("rel_score")).collect()]
    assert got == labels


@pytest.mark.parametrize("latest, champion, promoted", [
    (0.91, 0.90, True), (0.90, 0.90, True), (0.89, 0.90, False), (0.5, None, True)])
def test_promotion(spark, latest, champion, promoted):
    versions = spark.createDataFrame([("m", 1, champion if champion is not None else 0.1), ("m", 2, latest)],
                                     "model_name string, version int, nDCG5 double")
    aliases = spark.createDataFrame([("m", "champion", 1)] if champion is not None else [],
                                    "model_name string, alias string, version int")
    row = reg.promote_champion(versions, aliases).first()
    assert row["promoted"] is promoted
    assert row["new_champion"] == (2 if promoted else 1)


BODIES = [
    {"titles": [{"id": "tt1", "primaryTitle": "Alpha", "type": "tvMiniSeries", "startYear": 1999,
                 "rating": {"aggregateRating": 8.1, "voteCount": 1200}}]},
    {"data": {"edges": [{"node": {"entity": {"id": "tt2", "titleText": {"text": "Beta"},
                                             "releaseYear": {"year": 2004}, "titleType": {"text": "Movie"},
                                             "ratingsSummary": {"aggregateRating": 8.1, "voteCount": 5000}}}}]}},
    {"results": [{"url": "/title/tt3/", "name": "Gamma", "year": "(2010-2013)", "imDbRating": "7.4",
                  "ratingVotes": "12,345"}]},
    {"items": [{"tconst": "tt4", "imDbRating": "", "averageRating": 9}]},
    [{"id": "tt5", "rating": 7.5}],
    [{"title": {"id": "tt6", "titleText": {"text": "Zeta"}}}],
    {"z": [{"id": "tt7"}], "a": [{"id": "tt8"}]},
    {"titles": [{"title": "No id"}]},
]
EXPECTED = {
    "tt1": ("Alpha", 1999, 8.1, 1200, "tvMiniSeries"),
    "tt2": ("Beta", 2004, 8.1, 5000, "Movie"),
    "tt3": ("Gamma", 2010, 7.4, 12345, None),
    "tt4": ("Untitled", None, 0.0, None, None),
    "tt5": ("Untitled", None, 7.5, None, None),
    "tt6": ("Zeta", None, None, None, None),
    "tt7": ("Untitled", None, None, None, None),
}


def test_title_normalization(spark):
    rows = [(f"r{i}", 1, 200, json.dumps(b)) for i, b in enumerate(BODIES)]
    responses = spark.createDataFrame(rows, "request_id string, attempt int, status int, body string")
    titles = rs.normalize_titles(rs.explode_results(responses)).collect()
    got = {r["id"]: (r["title"], r["year"], r["rating"], r["ratingVotes"], r["type"]) for r in titles}
    assert "" in got and "tt8" not in got
    del got[""]
    assert got == EXPECTED


def _wrapped(item, times):
    return item if times == 0 else {"node": _wrapped(item, times - 1)}


@pytest.mark.parametrize("item, field, expected", [
    (_wrapped({"id": "tt1"}, 7), "id", "tt1"),
    (_wrapped({"id": "tt1"}, 60), "id", "tt1"),
    ({"year": {"year": {"year": {"year": "in 1987"}}}}, "year", 1987),
    ({"year": 99999999999, "startYear": 2001}, "year", 2001),
    ({"rating": "1e999", "averageRating": 6.5}, "rating", 6.5),
    ({"rating": 10 ** 400}, "rating", None),
    ({"ratingVotes": 1e30, "ratingcount": "1,204"}, "ratingVotes", 1204),
    ({"rating": 7}, "ratingVotes", None),
    ({"rating": {"votes": " 12 "}}, "ratingVotes", 12),
    ({"title": "\ud83d"}, "title", "?"),
    ({"url": None}, "url", None),
    ("text", "title", "Untitled"),
    (None, "id", ""),
])
def test_odd_title_records(item, field, expected):
    assert dict(zip(TITLE_FIELDS, title_record(item)))[field] == expected


def test_search_titles_and_cards(spark):
    """Made-up answers: the first attempt holds nothing, the second one ranks by rating, then votes."""
    second = {"results": [{"id": "tt1", "rating": "1e999"}, {"name": "no id", "rating": 10},
                          {"id": "tt2", "rating": 8, "ratingVotes": 5, "type": "tvMovie"},
                          {"id": "tt3", "rating": 8, "ratingVotes": "1,000", "year": 99999999999}]}
    rows = [("r", 1, 200, "{}"), ("r", 2, 200, json.dumps(second)), ("r", 3, 200, '[{"id": "tt9"}]'),
            ("x", 1, 500, '[{"id": "tt9"}]'), ("n", 1, 200, None)]
    responses = spark.createDataFrame(rows, "request_id string, attempt int, status int, body string").withColumns(
        {"query_text": F.lit("q"), "received_at": F.current_timestamp()})
    titles = rs.search_titles(responses)
    got = [(r["result_rank"], r["id"], r["attempt"], r["pos"]) for r in titles.orderBy("result_rank").collect()]
    assert got == [(1, "tt3", 2, 3), (2, "tt2", 2, 2), (3, "tt1", 2, 0)]
    cards = [(r["id"], r["year_label"], r["rating_label"], r["type_label"])
             for r in rs.result_cards(titles).orderBy("result_rank").collect()]
    assert cards == [("tt3", "Año por confirmar", "8.0", "Unknown type"),
                     ("tt2", "Año por confirmar", "8.0", "Tv Movie"),
                     ("tt1", "Año por confirmar", "N/A", "Unknown type")]


def test_result_order_within_a_request(spark):
    items = [json.dumps(b[next(iter(b))][0]) if isinstance(b, dict) and "data" not in b else None
             for b in BODIES[:4]]
    items[1] = json.dumps(BODIES[1]["data"]["edges"][0])
    df = spark.createDataFrame([("r", 1, i, it) for i, it in enumerate(items)],
                               "request_id string, attempt int, pos int, item string")
    ranked = rs.rank_results(rs.normalize_titles(df)).orderBy("result_rank").collect()
    assert [r["id"] for r in ranked] == ["tt2", "tt1", "tt3", "tt4"]


def test_first_usable_attempt_wins(spark):
    rows = [("r", 1, 200, json.dumps({"errors": [], "titles": [{"id": "tt9"}]})),
            ("r", 2, 200, json.dumps({"titles": [{"id": "tt1"}]})),
            ("r", 2, 200, json.dumps({"titles": [{"id": "tt1"}]})),
            ("e", 1, 503, "<html>"), ("e", 2, 404, "not found"),
            ("n", 1, 200, json.dumps({"titles": []}))]
    df = spark.createDataFrame(rows, "request_id string, attempt int, status int, body string").withColumn(
        "query_text", F.lit("q")).withColumn("received_at", F.current_timestamp())
    got = {r["request_id"]: r for r in rs.pick_response(df).collect()}
    assert (got["r"]["outcome"], got["r"]["chosen_attempt"], got["r"]["n_attempts"]) == ("ok", 2, 2)
    assert (got["e"]["outcome"], got["e"]["error_status"]) == ("error", 404)
    assert got["n"]["outcome"] == "no_results"


@pytest.mark.parametrize("raw, label", [("tvMiniSeries", "Tv Mini Series"), ("video_game", "Video Game"),
                                        ("sci-fi", "Sci-Fi"), (None, "Unknown type"), ("", "Unknown type")])
def test_type_labels(spark, raw, label):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(rs.type_label(F.col("t"))).first()[0] == label
