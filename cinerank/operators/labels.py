"""Relevance scores and graded labels of retrieved candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Blend weights (similarity, rating, votes) per query emphasis; any other
# emphasis uses DEFAULT_WEIGHTS.
EMPHASIS_WEIGHTS = {
    "rating": (0.4, 0.4, 0.2),
    "popularity": (0.3, 0.2, 0.5),
}
DEFAULT_WEIGHTS = (0.2, 0.6, 0.2)
RATING_SCALE = 10.0
LOG_VOTES_SCALE = 15.0


def _weight(i: int, weights: dict, default: tuple):
    expr = None
    for name, w in weights.items():
        cond = F.col("emphasis") == F.lit(name)
        expr = F.when(cond, F.lit(w[i])) if expr is None else expr.when(cond, F.lit(w[i]))
    return F.lit(default[i]) if expr is None else expr.otherwise(F.lit(default[i]))


def relevance_scores(candidates: DataFrame, weights: dict = EMPHASIS_WEIGHTS,
                     default: tuple = DEFAULT_WEIGHTS, rating_scale: float = RATING_SCALE,
                     log_votes_scale: float = LOG_VOTES_SCALE) -> DataFrame:
    """Add ``rel_score = a*sim + b*rating/10 + c*log_votes/15`` (unclamped).

    ``candidates`` carries the query's ``emphasis``; the weights are a CASE
    expression, so the blend stays in generated code.
    """
    a, b, c = (_weight(i, weights, default) for i in range(3))
    score = (a * F.col("sim_embedding") + b * (F.col("imdb_rating") / F.lit(rating_scale))
             + c * (F.col("imdb_votes_log") / F.lit(log_votes_scale)))
    return candidates.withColumn("rel_score", score)


def grade_labels(scored: DataFrame, n_bins: int = 5, by: str = "query_id",
                 score: str = "rel_score", tie: str = "imdb_id") -> DataFrame:
    """Cut each query's rows into ``n_bins`` grades by descending score.

    With n rows and zero-based rank r: ``width = max(1, n div B)`` and
    ``label = B - 1 - min(B - 1, r div width)``; the remainder falls into
    grade 0.  This is not ``ntile``, which spreads the remainder over the
    top grades.
    """
    w = Window.partitionBy(by).orderBy(F.desc(score), F.asc(tie))
    n = F.count(F.lit(1)).over(Window.partitionBy(by))
    r = F.row_number().over(w) - 1
    width = F.greatest(F.lit(1), F.floor(n / F.lit(n_bins)))
    label = F.lit(n_bins - 1) - F.least(F.lit(n_bins - 1), F.floor(r / width))
    return scored.withColumn("label", label.cast("int"))
