"""The enriched catalog from files on disk, with lines that cannot be used."""

from __future__ import annotations

import gzip

from cinerank.plans.dumps import catalog_from_files
from cinerank.sources.files import latest_stage


def test_bad_lines_are_set_aside(spark, tmp_path):
    titles = ["tconst\ttitleType\tprimaryTitle\toriginalTitle\tstartYear\tgenres",
              'tt1\tmovie\t"Open  quote \t\\N\t1999\tDrama, Crime', "tt2\tmovie\t é \tx\tsoon\t",
              "tt3\tshort\tThree\tx\t2001\tDrama", "tt4\tmovie"]
    ratings = ["tconst\taverageRating\tnumVotes", "tt1\t7.5\t1000", "tt2\t6.0\t5000", "tt3\t6.0\t5000", "tt4\t1.0\tmany"]
    for name, lines in {"titles.tsv.gz": titles, "ratings.tsv.gz": ratings}.items():
        with gzip.open(tmp_path / name, "wt", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")
    (tmp_path / "answers.jsonl").write_text("\n".join([
        '{"imdb_id":"tt1","fetched_at":"2026-01-01T00:00:00Z","raw":{"Plot":"old"}}',
        '{"imdb_id":"tt1","fetched_at":"2026-01-02T00:00:00Z","raw":{"Plot":"first","Plot":" last "}}',
        '{"imdb_id":"tt1","fetched_at":"2026-01-03T00:00:00Z","raw":{"Plot":"cut sh',
        '{"imdb_id":"tt2","fetched_at":"2026-01-01T00:00:00Z","raw":[1,2]}',
        '{"imdb_id":"tt2","fetched_at":"2026-01-01T00:00:00Z","raw":{"Runtime":"90 min"}}',
        '{"fetched_at":"2026-01-01T00:00:00Z","raw":{"Plot":"whose?"}}', "<html>busy</html>", ""]))
    found = catalog_from_files(spark, *(str(tmp_path / n) for n in ("titles.tsv.gz", "ratings.tsv.gz", "answers.jsonl")))
    rows = {r["imdb_id"]: tuple(r)[1:8] + (r["Plot"],) for r in found.collect()}
    assert rows == {"tt1": ('"Open  quote ', 1999, "Drama, Crime", 7.5, 1000, None, None, " last "),
                    "tt2": (" é ", None, None, 6.0, 5000, "90 min", None, None)}
    bad = spark.read.parquet(latest_stage(spark, "fetch_lines_quarantine")).collect()
    assert sorted((r["line"] or r["raw"])[:9] for r in bad) == ["<html>bus", "[1,2]", '{"Plot":"', '{"imdb_id']
