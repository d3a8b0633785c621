"""Search-log analytics: volumes, popular texts and outcomes over time."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.dates import utc_date, utc_hour
from cinerank.functions.text import normalize_search_text
from cinerank.operators.responses import request_outcomes
from cinerank.session import ship_package


def search_requests(responses: DataFrame) -> DataFrame:
    """One row per request: UTC day of its first answer and its normalized text.

    The text is that of the lowest attempt.  Requests whose text is empty
    after normalization are dropped.  Min-of-struct aggregates make
    repeated log rows harmless.
    """
    per = responses.groupBy("request_id").agg(
        F.min("received_at").alias("_first"),
        F.min(F.struct("attempt", "query_text")).alias("_low"))
    out = per.select("request_id", utc_date(F.col("_first")).alias("day"),
                     normalize_search_text(F.col("_low.query_text")).alias("text"))
    return out.filter(F.col("text") != "")


def search_query_volume(responses: DataFrame) -> DataFrame:
    """Requests per UTC day and normalized text."""
    return search_requests(responses).groupBy("day", "text").agg(
        F.count(F.lit(1)).alias("n_requests"))


def top_search_texts(responses: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most searched texts with their share of all requests.

    Counts per text are partially aggregated, so one text holding a large
    share of the log is combined map-side.  The total is a single scalar.
    """
    reqs = search_requests(responses)
    counts = reqs.groupBy("text").agg(F.count(F.lit(1)).alias("n_requests"))
    total = reqs.count()
    top = counts.orderBy(F.desc("n_requests"), F.asc("text")).limit(n)
    w = Window.orderBy(F.desc("n_requests"), F.asc("text"))
    share = F.col("n_requests") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return top.select(F.row_number().over(w).cast("int").alias("text_rank"), "text",
                      "n_requests", share.alias("share"))


def search_session_funnel(responses: DataFrame) -> DataFrame:
    """Per normalized text: the share of requests that each of three endpoints answered, or none.

    A request counts for the attempt that answered it, not for those before.
    Requests with an empty text are skipped.
    """
    r = request_outcomes(responses).withColumn("text", normalize_search_text(F.col("query_text"))).filter("text <> ''")
    n = F.count(F.lit(1))
    shares = {name: F.count_if(F.coalesce(F.col("chosen_attempt") == attempt, F.lit(False)))
              for attempt, name in enumerate(("first_share", "second_share", "third_share"), 1)}
    return r.groupBy("text").agg(n.alias("n_requests"), *[(c / n).alias(name) for name, c in shares.items()],
                                 (F.count_if(F.col("outcome") != "ok") / n).alias("unanswered_share"))


def search_outcome_daily(responses: DataFrame) -> DataFrame:
    """Requests per UTC day by outcome, with fallbacks and the answered rate."""
    r = request_outcomes(responses).withColumn("day", utc_date(F.col("first_received_at")))
    agg = r.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("outcome") == "ok").cast("bigint").alias("n_ok"),
        F.count_if(F.col("outcome") == "no_results").cast("bigint").alias("n_no_results"),
        F.count_if(F.col("outcome") == "error").cast("bigint").alias("n_error"),
        F.count_if(F.col("n_attempts") > 1).cast("bigint").alias("n_fallback"))
    return agg.withColumn("ok_rate", F.col("n_ok") / F.col("n_requests"))


def hourly_volume_aggregates() -> list:
    """Hourly counts over rows that are already one per (request_id, attempt)."""
    from cinerank.operators.responses import is_2xx
    return [
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("attempt") == 1).cast("bigint").alias("n_requests"),
        F.count_if(~F.coalesce(is_2xx(F.col("status")), F.lit(False))).cast("bigint").alias("n_errors"),
    ]


def received_hour(col: str = "received_at") -> F.Column:
    """The UTC hour an attempt was received in."""
    return utc_hour(F.col(col)).alias("hour")


def search_volume_hourly(responses: DataFrame) -> DataFrame:
    """Per UTC hour of receipt: distinct attempts, new requests (attempt 1)
    and failed attempts (status outside 200-299); logged copies count once."""
    pairs = responses.dropDuplicates(["request_id", "attempt"])
    return pairs.groupBy(received_hour()).agg(*hourly_volume_aggregates())


def approx_distinct_search_texts(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Requests (exact) and distinct texts (HyperLogLog++ estimate) per day."""
    return search_requests(responses).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("text", rsd).cast("double").alias("distinct_texts"))


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Reduce a frequency summary to at most ``k`` counters.

    Subtracting the (k+1)-th largest count from all counters and keeping the
    positive ones is the merge step of mergeable Misra-Gries summaries: each
    kept estimate undercounts by at most N / (k + 1).
    """
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def approx_top_search_texts(responses: DataFrame, min_share: float = 0.02,
                            counters: int = 1000) -> DataFrame:
    """Heavy-hitter texts (at least ``min_share`` of requests) with estimates.

    Every partition builds a Misra-Gries summary of at most ``counters``
    texts; the summaries are merged by key and reduced once more.  Estimates
    undercount by at most N / (counters + 1), so a text is reported when its
    estimate reaches ``min_share * N`` minus that bound: every true heavy
    hitter is found, and only texts near the threshold can be added.  Only
    summaries, never the distinct texts, are shuffled.
    """
    ship_package(responses.sparkSession)
    texts = search_requests(responses).select("text")

    def summarize(batches):
        total = None
        for b in batches:
            c = b["text"].value_counts()
            total = c if total is None else total.add(c, fill_value=0)
            total = _misra_gries(total, counters)
        if total is not None and len(total):
            yield pd.DataFrame({"text": total.index.astype(str), "c": total.values.astype("int64")})

    merged = texts.mapInPandas(summarize, "text string, c bigint").groupBy("text").agg(
        F.sum("c").alias("c"))
    n = texts.count()
    cut_rows = merged.orderBy(F.desc("c"), F.asc("text")).limit(counters + 1).collect()
    cut = cut_rows[counters]["c"] if len(cut_rows) > counters else 0
    bound = n / (counters + 1)
    est = F.col("c") - F.lit(cut)
    return merged.select("text", est.cast("bigint").alias("est_requests")).filter(
        F.col("est_requests") >= F.lit(min_share * n - bound))
