"""Model registry tables: versions with metrics, and aliases such as champion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAMPION = "champion"


def promote_champion(versions: DataFrame, aliases: DataFrame, metric: str = "nDCG5",
                     alias: str = CHAMPION) -> DataFrame:
    """Per model: promote the latest version when its metric is at least the
    champion's, or when the model has no champion yet (a tie promotes)."""
    latest = versions.groupBy("model_name").agg(
        F.max_by(F.struct(F.col("version").alias("v"), F.col(metric).alias("m")), F.col("version")).alias("_l"))
    champ = aliases.filter(F.col("alias") == F.lit(alias)).groupBy("model_name").agg(
        F.max("version").alias("champion_version"))
    metric_of = versions.select("model_name", F.col("version").alias("champion_version"),
                                F.col(metric).alias("champion_metric")).dropDuplicates(
        ["model_name", "champion_version"])
    joined = (latest.join(champ, "model_name", "left")
              .join(metric_of, ["model_name", "champion_version"], "left"))
    promoted = F.col("champion_version").isNull() | (
        F.col("_l.m") >= F.col("champion_metric"))
    promoted = F.coalesce(promoted, F.lit(False))
    return joined.select(
        "model_name", F.col("_l.v").cast("int").alias("latest_version"),
        F.col("_l.m").cast("double").alias("latest_metric"),
        F.col("champion_version").cast("int"), F.col("champion_metric").cast("double"),
        promoted.alias("promoted"),
        F.when(promoted, F.col("_l.v")).otherwise(F.col("champion_version")).cast("int").alias("new_champion"))


def apply_promotions(aliases: DataFrame, decisions: DataFrame, alias: str = CHAMPION) -> DataFrame:
    """The alias table with each model's champion moved to ``new_champion``.

    Other aliases are copied unchanged.
    """
    others = aliases.filter(F.col("alias") != F.lit(alias)).select("model_name", "alias", "version")
    champs = decisions.filter(F.col("new_champion").isNotNull()).select(
        "model_name", F.lit(alias).alias("alias"), F.col("new_champion").alias("version"))
    return others.unionByName(champs).dropDuplicates()
