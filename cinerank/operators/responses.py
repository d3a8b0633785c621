"""Logged search responses: outcomes, result items and normalized titles.

Bodies are JSON of many shapes.  The result list of a body is its first
array in document order (see ``functions.json.first_array_items``), and
each item is conformed to one title record (see ``operators.titles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.json import (first_array_items, first_array_text, first_array_variants,
                                     is_json, variant_kind)
from cinerank.operators.titles import TITLE_FIELDS, item_title, list_titles
from cinerank.session import ship_package

RESULT_LIMIT = 20


def is_2xx(status) -> F.Column:
    return (status >= 200) & (status <= 299)


def with_result_list(responses: DataFrame) -> DataFrame:
    """Add ``parsed`` (body is JSON), ``result_text`` (the body from its first
    array on) and ``n_items`` (that array's length, counted by a streaming
    scan that builds no values)."""
    parsed = is_json(F.col("body"))
    n_items = F.json_array_length(F.col("result_text"))
    return (responses.withColumn("parsed", parsed)
            .withColumn("result_text", F.when(F.col("parsed"), first_array_text(F.col("body"))))
            .withColumn("n_items", F.when(n_items >= 0, n_items)))


def usable_answer() -> F.Column:
    """A 2xx attempt whose body is JSON with a non-empty first array."""
    return is_2xx(F.col("status")) & F.col("parsed") & (F.coalesce(F.col("n_items"), F.lit(0)) > 0)


def outcome_aggregates() -> list:
    """Per-request aggregates over rows carrying ``parsed`` and ``n_items``.

    Every aggregate is a minimum or maximum over structs, or the set of
    attempt numbers, so repeated log rows change nothing, the grouping on
    ``request_id`` is partially aggregated in one shuffle, and the same
    aggregates run as streaming state.  A request's attempts are a handful
    of endpoint numbers, so its set stays small even when one request holds
    many rows.
    """
    usable = usable_answer()
    n_attempts = F.size(F.collect_set("attempt"))
    return [
        F.min(F.struct("attempt", "query_text")).alias("_first"),
        n_attempts.cast("int").alias("n_attempts"),
        F.min(F.when(usable, F.struct("attempt", "n_items"))).alias("_ok"),
        F.max(F.when(~is_2xx(F.col("status")), F.struct("attempt", "status"))).alias("_err"),
        F.min("received_at").alias("first_received_at"),
    ]


def finish_outcomes(agg: DataFrame) -> DataFrame:
    """Outcome columns from the per-request aggregates."""
    outcome = (F.when(F.col("_ok").isNotNull(), "ok")
               .when(F.col("_err").isNotNull(), "error").otherwise("no_results"))
    return agg.select(
        "request_id", F.col("_first.query_text").alias("query_text"), "n_attempts",
        outcome.alias("outcome"),
        F.col("_ok.attempt").cast("int").alias("chosen_attempt"),
        F.col("_ok.n_items").cast("int").alias("n_results"),
        F.when(F.col("_ok").isNull(), F.col("_err.status")).cast("int").alias("error_status"),
        "first_received_at")


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Per request: outcome, chosen attempt, result count, error status, first time."""
    agg = with_result_list(responses).groupBy("request_id").agg(*outcome_aggregates())
    return finish_outcomes(agg)


PICK_COLUMNS = ["request_id", "query_text", "n_attempts", "outcome", "chosen_attempt",
                "n_results", "error_status"]


def pick_response(responses: DataFrame) -> DataFrame:
    """Which attempt answered each request, or how it failed."""
    return request_outcomes(responses).select(PICK_COLUMNS)


def distinct_attempts(responses: DataFrame) -> DataFrame:
    """One row per (request_id, attempt); logged copies collapse."""
    return responses.dropDuplicates(["request_id", "attempt"])


def explode_results(responses: DataFrame) -> DataFrame:
    """One row per element of the first array of each 2xx JSON body.

    ``item`` is the element as JSON text (objects keep document key order)
    and ``kind`` its JSON type.
    """
    r = distinct_attempts(responses).filter(is_2xx(F.col("status")) & is_json(F.col("body")))
    arr = r.select("request_id", "attempt",
                   first_array_items(F.col("body")).alias("_t"),
                   first_array_variants(F.col("body")).alias("_v"))
    zipped = arr.select("request_id", "attempt", F.posexplode(F.arrays_zip("_t", "_v")).alias("pos", "e"))
    kind = variant_kind(F.col("e._v"))
    item = F.when(kind.isin("object", "array"), F.col("e._t")).otherwise(F.to_json(F.col("e._v")))
    return zipped.select("request_id", "attempt", F.col("pos").cast("int"), kind.alias("kind"),
                         item.alias("item"))


def attempt_status_stats(responses: DataFrame) -> DataFrame:
    """Attempts per endpoint and status, with null, unreadable and empty bodies."""
    r = with_result_list(distinct_attempts(responses))
    empty = is_2xx(F.col("status")) & F.col("parsed") & (F.coalesce(F.col("n_items"), F.lit(0)) == 0)
    return r.groupBy("attempt", "status").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("body").isNull()).cast("bigint").alias("n_null_body"),
        F.count_if(F.col("body").isNotNull() & ~F.col("parsed")).cast("bigint").alias("n_bad_json"),
        F.count_if(empty).cast("bigint").alias("n_empty"))


# ---------------------------------------------------------------- titles


def normalize_titles(items: DataFrame, item_col: str = "item") -> DataFrame:
    """Conform result items (JSON text) of many shapes to one title record.

    See ``operators.titles`` for the rules.
    """
    ship_package(items.sparkSession)
    keep = [c for c in items.columns if c != item_col]
    return items.select(*keep, item_title(F.col(item_col)).alias("_r")).select(*keep, "_r.*")


def rank_results(titles: DataFrame, limit: int = RESULT_LIMIT, by: str = "request_id") -> DataFrame:
    """Per request: drop items without id, order by rating then votes
    (descending, missing as 0) then position, and keep ``limit``."""
    w = Window.partitionBy(by).orderBy(F.desc(F.coalesce("rating", F.lit(0.0))),
                                       F.desc(F.coalesce("ratingVotes", F.lit(0))), F.asc("pos"))
    ranked = titles.filter(F.col("id") != "").withColumn("result_rank", F.row_number().over(w))
    return ranked.filter(F.col("result_rank") <= limit)


def search_titles(responses: DataFrame, limit: int = RESULT_LIMIT) -> DataFrame:
    """Each request's ranked result list from its answering attempt.

    One pass over the log: the per-request aggregation that decides the
    outcome also carries the answering attempt's result text (the smallest
    usable attempt), so only that attempt's items are parsed.  They are ranked
    within their row, in the order of ``rank_results``, without a second shuffle.
    """
    r = with_result_list(responses)
    won = F.min(F.when(usable_answer(), F.struct("attempt", "result_text"))).alias("_won")
    agg = r.groupBy("request_id").agg(*outcome_aggregates(), won)
    answered = agg.filter(F.col("_won").isNotNull())
    ship_package(responses.sparkSession)
    titles = answered.select("request_id", F.col("_won.attempt").cast("int").alias("attempt"),
                             list_titles(F.col("_won.result_text")).alias("titles"))
    keyed = F.transform("titles", lambda t, pos: F.struct(
        F.coalesce(t["rating"], F.lit(0.0)).alias("rating"),
        F.coalesce(t["ratingVotes"], F.lit(0)).alias("votes"), (-pos).alias("place"), t.alias("title")))
    best = F.slice(F.sort_array(F.filter(keyed, lambda k: k["title"]["id"] != ""), asc=False), 1, limit)
    return titles.select("request_id", "attempt", F.posexplode(best).alias("at", "k")).select(
        "request_id", (F.col("at") + 1).alias("result_rank"), "attempt", (-F.col("k.place")).alias("pos"),
        "k.title.*")


# ---------------------------------------------------------------- display


def type_label(t) -> F.Column:
    """Readable type: split underscores and lower-to-upper joins, capitalize words.

    ``tvMiniSeries`` reads ``Tv Mini Series``, ``video_game`` ``Video Game``
    and ``sci-fi`` ``Sci-Fi``.  Null or empty reads ``Unknown type``.
    """
    spaced = F.lower(F.regexp_replace(F.regexp_replace(t, "_", " "), "([a-z])([A-Z])", "$1 $2"))
    tokens = F.regexp_extract_all(spaced, F.lit(r"([A-Za-z0-9_]+|[^A-Za-z0-9_]+)"), 1)
    cap = F.transform(tokens, lambda w: F.when(w.rlike("^[A-Za-z0-9_]"),
                                               F.concat(F.upper(F.left(w, F.lit(1))), F.substring(w, 2, 1 << 30)))
                      .otherwise(w))
    label = F.array_join(cap, "")
    return F.when(F.coalesce(t, F.lit("")) == "", F.lit("Unknown type")).otherwise(label)


def result_cards(titles: DataFrame) -> DataFrame:
    """Display rows: type label, one-decimal rating and placeholders."""
    return titles.select(
        "request_id", "result_rank", "id", "title",
        F.coalesce(F.col("year").cast("string"), F.lit("Año por confirmar")).alias("year_label"),
        F.when(F.col("rating").isNull(), F.lit("N/A"))
        .otherwise(F.format_string("%.1f", F.col("rating"))).alias("rating_label"),
        "ratingVotes", type_label(F.col("type")).alias("type_label"), "image", "url")


def title_details(responses: DataFrame, key: str = "imdb_id", title_key: str = "primaryTitle",
                  plot_key: str = "plot", image_path: str = "primaryImage.url",
                  ok=None) -> DataFrame:
    """Title, plot and image of detail responses, with defaults for missing keys.

    ``responses`` has ``key``, ``status`` and ``body``.  A response counts as
    answered when ``ok`` holds (by default status 200 and a JSON object);
    any other response becomes an error row carrying its status.
    """
    v = F.try_parse_json(F.col("body"))
    answered = ok if ok is not None else (F.col("status") == 200) & (v.isNotNull())
    title = F.coalesce(F.try_variant_get(v, f"$['{title_key}']", "string"), F.lit("Unknown title"))
    plot = F.coalesce(F.try_variant_get(v, f"$['{plot_key}']", "string"), F.lit("No plot available"))
    image = F.try_variant_get(v, "$." + image_path, "string")
    return responses.select(
        key, F.col("status").cast("int").alias("status"), answered.alias("ok"),
        F.when(answered, title).alias("title"), F.when(answered, plot).alias("plot"),
        F.when(answered, image).alias("image"),
        F.when(~answered, F.format_string("request failed with status %d", F.col("status")))
        .alias("error"))
