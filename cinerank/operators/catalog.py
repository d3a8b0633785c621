"""Catalog stage: titles and ratings to the movie catalog, plus summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import split_genres

CATALOG_COLUMNS = ["imdb_id", "title", "year", "genres", "imdb_rating", "imdb_votes"]


def select_titles(basics: DataFrame, title_type: str = "movie") -> DataFrame:
    """Keep one title type (exact, case-sensitive) and project the catalog columns."""
    return basics.filter(F.col("titleType") == F.lit(title_type)).select(
        F.col("tconst").alias("imdb_id"),
        F.col("primaryTitle").alias("title"),
        F.col("startYear").cast("int").alias("year"),
        F.col("genres"))


def filter_min_votes(ratings: DataFrame, min_votes: int = 1000) -> DataFrame:
    """Keep ratings at or above the vote threshold; null votes drop out."""
    return ratings.filter(F.col("numVotes") >= F.lit(min_votes))


def join_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner equi-join of titles and ratings; unrated titles drop out."""
    r = ratings.select(F.col("tconst").alias("imdb_id"),
                       F.col("averageRating").cast("double").alias("imdb_rating"),
                       F.col("numVotes").cast("bigint").alias("imdb_votes"))
    return titles.join(r, "imdb_id", "inner")


def build_catalog(basics: DataFrame, ratings: DataFrame, title_type: str = "movie",
                  min_votes: int = 1000) -> DataFrame:
    """Movies with at least ``min_votes`` votes, with rating and votes attached.

    The vote filter is applied to the ratings before the join, so it reaches
    the Parquet scan and shrinks the shuffle.
    """
    titles = select_titles(basics, title_type)
    return join_ratings(titles, filter_min_votes(ratings, min_votes)).select(CATALOG_COLUMNS)


def decade(col: str = "year"):
    """``floor(year / 10) * 10`` as INT; null stays null."""
    return (F.floor(F.col(col) / F.lit(10)) * F.lit(10)).cast("int")


def catalog_by_decade(catalog: DataFrame) -> DataFrame:
    """Movies, mean rating, total and largest votes per release decade."""
    return catalog.groupBy(decade().alias("decade")).agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.avg("imdb_rating").alias("avg_rating"),
        F.sum("imdb_votes").cast("bigint").alias("total_votes"),
        F.max("imdb_votes").cast("bigint").alias("max_votes"))


def genre_decade_counts(catalog: DataFrame) -> DataFrame:
    """Distinct movies per (genre, decade) pair, the grid behind decade queries."""
    rows = catalog.select("imdb_id", decade().alias("decade"),
                          F.explode(split_genres(F.col("genres"))).alias("genre"))
    return rows.groupBy("genre", "decade").agg(
        F.countDistinct("imdb_id").alias("n_movies"))


def approx_vote_quantiles(catalog: DataFrame, probabilities=(0.5, 0.9, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate vote-count percentiles per decade.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so a decade holding most movies never has to
    be sorted in one task.  The rank error is at most ``1 / accuracy`` of the
    group size.
    """
    q = F.percentile_approx("imdb_votes", list(probabilities), accuracy)
    names = [f"p{int(round(p * 100))}_votes" for p in probabilities]
    agg = catalog.groupBy(decade().alias("decade")).agg(
        F.count(F.lit(1)).alias("n_movies"), q.alias("_q"))
    return agg.select("decade", "n_movies",
                      *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
