"""Jobs over the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import registry as reg
from cinerank.sources.files import write_stage
from cinerank.sources.tables import Tables


def promote_champion(spark: SparkSession, root: str) -> DataFrame:
    """Champion decisions per model; the moved alias table is stored."""
    t = Tables(spark, root)
    decisions = reg.promote_champion(t.model_versions, t.model_aliases)
    write_stage(reg.apply_promotions(t.model_aliases, decisions), "model_aliases")
    return decisions
