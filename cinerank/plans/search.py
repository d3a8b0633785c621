"""Jobs over the search-response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import responses as rs
from cinerank.operators.records import classify_records
from cinerank.operators import searchlog as sl
from cinerank.sources.tables import Tables


def _log(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).search_responses


def pick_response(spark, root):
    """Answering attempt or failure of every logged request."""
    return rs.pick_response(_log(spark, root))


def explode_results(spark, root):
    """Result items of every successful body, with positions."""
    return rs.explode_results(_log(spark, root))


def normalize_titles(spark, root):
    """Every result item conformed to one title record."""
    return rs.normalize_titles(rs.explode_results(_log(spark, root)))


def search_titles(spark, root):
    """Ranked result list (up to 20 titles) of every answered request."""
    return rs.search_titles(_log(spark, root))


def result_cards(spark, root):
    """Display rows of the ranked result lists."""
    return rs.result_cards(rs.search_titles(_log(spark, root)))


def title_details(spark, root):
    """Title, plot and poster of every stored metadata answer, or an error row.

    Stored records carry no HTTP status: a JSON object whose ``Response`` is
    not ``'False'`` counts as a 200 answer, an error body as 404, and an
    unreadable line as 502.
    """
    rec = classify_records(Tables(spark, root).fetch_records)
    status = F.when(F.col("is_object") & ~F.col("is_error"), 200).when(F.col("is_error"), 404).otherwise(502)
    responses = rec.select("imdb_id", "fetched_at", status.alias("status"), F.col("raw").alias("body"))
    return rs.title_details(responses, "imdb_id", title_key="Title", plot_key="Plot",
                            image_path="Poster")


def attempt_status_stats(spark, root):
    """Attempts per endpoint and status, with unreadable and empty bodies."""
    return rs.attempt_status_stats(_log(spark, root))


def search_query_volume(spark, root):
    """Requests per day and normalized text."""
    return sl.search_query_volume(_log(spark, root))


def top_search_texts(spark, root):
    """The 20 most searched texts."""
    return sl.top_search_texts(_log(spark, root))


def search_session_funnel(spark, root):
    """Which endpoint answered the requests for each text."""
    return sl.search_session_funnel(_log(spark, root))


def search_outcome_daily(spark, root):
    """Request outcomes per day."""
    return sl.search_outcome_daily(_log(spark, root))


def approx_distinct_search_texts(spark, root):
    """Estimated distinct texts per day."""
    return sl.approx_distinct_search_texts(_log(spark, root))


def approx_top_search_texts(spark, root):
    """Heavy-hitter texts with estimated counts."""
    return sl.approx_top_search_texts(_log(spark, root))


def search_volume_hourly(spark, root):
    """Distinct attempts, new requests and failed attempts per UTC hour."""
    return sl.search_volume_hourly(_log(spark, root)).select(
        "hour", "n_attempts", "n_requests", "n_errors")
