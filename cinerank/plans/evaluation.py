"""Jobs that inspect the labelled table: groups, split and ranking metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import evaluation as ev
from cinerank.plans.ltr import ltr_table

METRIC_KS = (5, 10, 15)


def ranker_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Query group, grade and the ranker's feature columns."""
    return ev.select_features(ltr_table(spark, root))


def group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per query group of the labelled table."""
    return ev.group_sizes(ltr_table(spark, root))


def split_by_query(spark: SparkSession, root: str) -> DataFrame:
    """Whole queries assigned to train or test, about 80 to 20."""
    return ev.split_by_query(ltr_table(spark, root))


def ndcg_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Per-query DCG, ideal DCG and NDCG at 10 of the similarity ranking."""
    return ev.ndcg_at_k(ltr_table(spark, root), score="sim_embedding", k=10)


def ranking_report(spark: SparkSession, root: str) -> DataFrame:
    """Pooled and per-query NDCG at 5, 10 and 15 of similarity on test queries."""
    ltr = ltr_table(spark, root)
    test = ev.rows_of_split(ltr, ev.split_by_query(ltr), "test")
    return ev.ranking_report(test, score="sim_embedding", ks=METRIC_KS)


def ranker_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each ranker feature's distribution in training against test queries."""
    ltr = ltr_table(spark, root)
    return ev.feature_drift(ltr, ev.split_by_query(ltr))
