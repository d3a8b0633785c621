"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last one packs them.  ``run`` writes every stage's
result to the shared checkpoint folder and reads it back, so a lost executor
repeats one stage at most.

Documents need the columns ``doc_id``, ``text`` and ``lang``; any others come
through unchanged, whatever their names, but for ``n_chars``, which follows the
text.  Null and empty texts are dropped by the first stage, and no documents
give no sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import jaccard, packing, quality, suffixes
from cinerank.llm.jobs import tokenizer_file
from cinerank.session import new_run_id, work_dir
from cinerank.sources.tables import table_path


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one column ``others``, so that no name clashes with a stage's own."""
    rest = [c for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*[F.col(f"`{c}`") for c in rest]) if rest else F.lit(0)).alias("others"))


def _put_back(kept: DataFrame, columns: list[str], *used: str, **changed: Column) -> DataFrame:
    """The documents' own columns again, in order; ``changed`` names those with new values."""
    return kept.select(*[changed.get(c, F.col(c) if c in used else F.col("others").getField(c)).alias(c)
                         for c in columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, those without words included."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = quality.score_quality(_set_aside(docs, "doc_id", "text", "lang"), labels).filter("keep")
    return _put_back(scored, docs.columns, "doc_id", "text", "lang")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    A document is a pair of id and text, so different texts under one id, or
    under none, are different documents.  A null id counts as the largest; of
    repeated rows one stays.
    """
    keyed = _set_aside(docs, "doc_id", "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = jaccard.near_duplicate_groups(keyed, id_col="row_key").distinct()
    ids = keyed.select("row_key", F.col("doc_id").alias("own_id")).distinct()
    by_id = F.struct(F.col("own_id").isNull(), "own_id", "row_key")
    first = (groups.join(ids, groups["doc_id"] == ids["row_key"]).groupBy("component_id")
             .agg(F.min_by("row_key", by_id).alias("row_key")))
    kept = keyed.dropDuplicates(["row_key"]).join(first, "row_key", "left_semi")
    return _put_back(kept, docs.columns, "doc_id", "text")


def remove_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut byte strings that an earlier document holds; drop documents left without text."""
    left = (suffixes.remove_repeated_strings(_set_aside(docs, "doc_id", "text"), carry=("others",))
            .filter(F.trim("kept") != "").select("doc_id", "kept", F.col("carried.others").alias("others")))
    changed = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return _put_back(left, docs.columns, "doc_id", **changed)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", remove_repeated_text),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{work_dir(spark)}/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
