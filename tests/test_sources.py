"""Readers and writers: round trips through fresh folders."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F

from cinerank.plans import catalog
from cinerank.sources.files import latest_stage, scan_ids, scan_ndjson, scan_tsv, write_ids, write_stage


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="cinerank-io-")


def test_tsv_dump_keeps_quotes_and_reads_nulls(spark):
    path = os.path.join(_scratch(), "basics.tsv.gz")
    lines = ["tconst\ttitleType\tprimaryTitle\tstartYear\tgenres\textra",
             "tt1\tmovie\tAlpha\t1999\tAction,Sci-Fi\tx",
             'tt2\tmovie\t"Open quote\t\\N\t\\N\ty']
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    cols = {"tconst": "string", "titleType": "string", "primaryTitle": "string",
            "startYear": "int", "genres": "string"}
    rows = {r["tconst"]: r for r in scan_tsv(spark, path, cols).collect()}
    assert rows["tt2"]["primaryTitle"] == '"Open quote'
    assert rows["tt2"]["startYear"] is None and rows["tt2"]["genres"] is None
    assert rows["tt1"]["startYear"] == 1999 and "extra" not in rows["tt1"].asDict()


def test_json_lines_with_declared_schema(spark):
    path = os.path.join(_scratch(), "records.jsonl")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"imdb_id": "tt1", "raw": json.dumps({"Plot": "A"})}) + "\n")
        fh.write(json.dumps({"imdb_id": "tt2", "raw": None}) + "\n")
    rows = {r["imdb_id"]: r["raw"] for r in scan_ndjson(spark, path).collect()}
    assert json.loads(rows["tt1"]) == {"Plot": "A"} and rows["tt2"] is None


def test_id_lists_round_trip_and_missing_checkpoint_is_empty(spark):
    ids = spark.createDataFrame([("tt1",), ("tt2",), ("tt2",)], "imdb_id string")
    stored = write_ids(ids, "ids_roundtrip")
    assert sorted(r[0] for r in stored.collect()) == ["tt1", "tt2", "tt2"]
    folder = os.path.join(_scratch(), "ckpt")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("tt1 \n\ttt2\r\n\n   \ntt3\n")
    assert sorted(r[0] for r in scan_ids(spark, folder).collect()) == ["tt1", "tt2", "tt3"]
    assert scan_ids(spark, os.path.join(folder, "absent")).count() == 0


def test_stage_tables_are_new_runs_and_the_newest_complete_one_wins(spark):
    first = spark.range(3).withColumn("v", F.lit("a"))
    second = spark.range(5).withColumn("v", F.lit("b"))
    write_stage(first, "roundtrip_stage")
    stored = write_stage(second, "roundtrip_stage")
    assert sorted(r["id"] for r in stored.collect()) == [0, 1, 2, 3, 4]
    newest = latest_stage(spark, "roundtrip_stage")
    assert newest is not None
    assert {r["v"] for r in spark.read.parquet(newest).collect()} == {"b"}


def test_catalog_ids_are_pending_without_a_checkpoint(spark, small_dir, tmp_path):
    for name in ("title_basics", "title_ratings"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    pending = catalog.pending_fetch_ids(spark, str(tmp_path))
    assert pending.count() == catalog.catalog_table(spark, str(tmp_path)).count() > 0
