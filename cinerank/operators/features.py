"""Per-movie features and the genre and decade summaries of the enriched catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.text import split_genres
from cinerank.operators.catalog import decade


def document_text(title: F.Column, plot: F.Column) -> F.Column:
    """``title + '. ' + plot``; null when either part is null."""
    return F.concat(title, F.lit(". "), plot)


def year_stats(df: DataFrame, col: str = "year") -> tuple:
    """Mean and sample standard deviation of the non-null years (two scalars)."""
    row = df.agg(F.avg(col).alias("m"), F.stddev_samp(col).alias("s")).first()
    return row["m"], row["s"]


def standardize(df: DataFrame, col: str = "year", out: str = "year_norm") -> DataFrame:
    """Global z-score with the sample standard deviation.

    The two statistics are one small aggregate, so they travel to the
    driver as scalars and come back as literals.  Zero or undefined spread
    gives null.
    """
    m, s = year_stats(df, col)
    if m is None or s is None or s == 0 or s != s:
        z = F.lit(None).cast("double")
    else:
        z = (F.col(col).cast("double") - F.lit(float(m))) / F.lit(float(s))
    return df.withColumn(out, z)


def genre_flag(genres: F.Column, genre: str = "Action") -> F.Column:
    """1 when ``genres`` contains ``genre`` as a case-sensitive substring."""
    return genres.contains(genre).cast("tinyint")


def movie_features(enriched: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """Document text, log votes, standardized year, age, plot length, Action flag."""
    with_z = standardize(enriched)
    return with_z.select(
        "imdb_id",
        document_text(F.col("title"), F.col("Plot")).alias("full_sentence"),
        F.log1p(F.col("imdb_votes").cast("double")).alias("imdb_votes_log"),
        F.col("year_norm"),
        (F.lit(as_of_year) - F.col("year")).cast("int").alias("movie_age"),
        F.length("Plot").cast("int").alias("plot_length"),
        genre_flag(F.col("genres")).alias("genre_action"))


def explode_genres(df: DataFrame) -> DataFrame:
    """One row per genre piece of each movie's comma-separated genres."""
    return df.select("imdb_id", F.explode(split_genres(F.col("genres"))).alias("genre"))


def genre_counts(genre_rows: DataFrame) -> DataFrame:
    """Rows per genre (exact comparison)."""
    return genre_rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n_rows"))


def top_genres(counts: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most frequent genres, ties by name in binary order, ranked from 1.

    ``limit`` after ``orderBy`` is a distributed top-n; the rank is then
    numbered over at most ``n`` rows.
    """
    top = counts.orderBy(F.desc("n_rows"), F.asc("genre")).limit(n)
    w = Window.orderBy(F.desc("n_rows"), F.asc("genre"))
    return top.select(F.row_number().over(w).cast("int").alias("genre_rank"), "genre", "n_rows")


def year_range(df: DataFrame) -> DataFrame:
    """Smallest and largest non-null year."""
    return df.agg(F.min("year").cast("int").alias("min_year"),
                  F.max("year").cast("int").alias("max_year"))


def distinct_decades(df: DataFrame) -> DataFrame:
    """Decades present among the non-null years."""
    return df.filter(F.col("year").isNotNull()).select(decade().alias("decade")).distinct()


def genre_slots(df: DataFrame, slots: int = 11) -> DataFrame:
    """Genres split on commas into ``slots`` positional fields, null-padded.

    Pieces are kept as written, empty ones included.  ``get`` returns null
    past the end of the array instead of failing.
    """
    parts = F.split(F.col("genres"), ",", -1)
    return df.select("imdb_id", *[F.get(parts, i).alias(f"genre_{i}") for i in range(slots)])
