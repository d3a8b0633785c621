"""Connected components of a link table, without gathering any component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.session import checkpoint_dir


def _edge(a: str, b: str) -> Column:
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of every node to its least neighbour.

    Every edge has its larger node in ``a``, before and after.
    """
    near = edges.select(F.inline(F.array(_edge("a", "b"), _edge("b", "a")))) if larger else edges
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = near.join(least, "a")
    if larger:
        out = tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.inline(F.array(_edge("b", "least"), _edge("a", "least"))))
    return out.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its least node) from links ``a``, ``b``.

    Alternates large-star and small-star steps, which need a number of rounds
    logarithmic in the longest chain, until every node is tied to its least
    one.  Nodes without a link to another node are left out.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    digest = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
    seen = digest(edges)
    while True:
        edges = _star(_star(edges, True), False).checkpoint()
        now = digest(edges)
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now
