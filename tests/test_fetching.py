"""Retry rules of the metadata fetch, with a scripted service and recorded waits."""

from __future__ import annotations

import json

import pytest

from cinerank.operators.fetching import RetryPolicy, fetch_one

OK = json.dumps({"Title": "Alpha", "Response": "True"})
NOT_FOUND = json.dumps({"Response": "False", "Error": "Movie not found!"})


class Scripted:
    """Plays back a fixed list of answers; an exception class is raised."""

    def __init__(self, answers):
        self.answers = list(answers)

    def __call__(self, key, timeout):
        answer = self.answers.pop(0)
        if isinstance(answer, type) and issubclass(answer, Exception):
            raise answer(key)
        return answer


@pytest.mark.parametrize("answers, tries, waits, stored", [
    ([(200, OK)], 1, [], True),
    ([(429, "slow down"), (503, "<html/>"), (200, OK)], 3, [5, 6], True),
    ([TimeoutError, (200, OK)], 2, [2], True),
    ([(200, NOT_FOUND)], 1, [], True),
    ([(500, "")] * 5, 5, [3, 6, 9, 12, 15], False),
    ([(200, "{truncated"), (404, json.dumps({"Error": "gone"}))], 2, [2], True),
    ([(200, "[1, 2]")] * 5, 5, [2, 4, 6, 8, 10], False),
])
def test_retry_rules(answers, tries, waits, stored):
    slept = []
    res = fetch_one("tt1", Scripted(answers), RetryPolicy(), slept.append)
    assert res["attempts"] == tries
    assert slept == waits
    assert (res["raw"] is not None) == stored


def test_fetch_job_spreads_keys_and_keeps_every_key(spark):
    from cinerank.operators.fetching import fetch_records

    ids = spark.createDataFrame([(f"tt{i}",) for i in range(50)], "imdb_id string")
    out = fetch_records(ids, lambda: (lambda key, timeout: (200, json.dumps({"id": key}))),
                        concurrency=4, sleep=lambda s: None)
    rows = out.collect()
    assert sorted(r["imdb_id"] for r in rows) == sorted(f"tt{i}" for i in range(50))
    assert all(json.loads(r["raw"])["id"] == r["imdb_id"] and r["attempts"] == 1 for r in rows)
    assert out.rdd.getNumPartitions() == 4


def test_a_stopped_run_is_continued_from_its_last_slice(spark, mid_dir, tmp_path):
    from cinerank.plans.catalog import pending_fetch_ids
    from cinerank.plans.fetch import fetch_metadata

    for name in ("title_basics", "title_ratings"):  # without a checkpoint, so every movie is pending
        (tmp_path / f"{name}.parquet").symlink_to(f"{mid_dir}/{name}.parquet")
    asked, stop = tmp_path / "asked", tmp_path / "stop"
    stop.touch()

    def transport():
        """A made-up service that notes every key and dies on the 100th while ``stop`` is there."""
        def answer(key, timeout):
            with open(asked, "a") as log:
                log.write(key + "\n")
            if stop.exists() and len(asked.read_text().split()) >= 100:
                raise SystemExit
            return 200, json.dumps({"id": key})
        return answer

    run = lambda: fetch_metadata(spark, str(tmp_path), transport, str(tmp_path / "state"), concurrency=1, slice_keys=50)
    pending = {r[0] for r in pending_fetch_ids(spark, str(tmp_path)).collect()}
    assert len(pending) > 100
    with pytest.raises(Exception):
        run()
    kept = {r[0] for r in spark.read.parquet(str(tmp_path / "state/answers")).select("imdb_id").collect()}
    assert 0 < len(kept) < 100
    stop.unlink()
    asked.write_text("")
    assert {r["imdb_id"] for r in run().collect()} == pending - kept == set(asked.read_text().split())
    assert run().count() == 0
    assert set(spark.read.text(str(tmp_path / "state/processed_ids")).toPandas()["value"]) == pending


def test_the_fetch_reads_the_reconciled_checkpoint(spark, small_dir, tmp_path):
    from cinerank.plans.catalog import catalog_table, reconcile_checkpoint
    from cinerank.plans.fetch import fetch_metadata

    for name in ("title_basics", "title_ratings", "fetch_records"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    done = {r[0] for r in reconcile_checkpoint(spark, str(tmp_path)).collect()}
    movies = {r["imdb_id"] for r in catalog_table(spark, str(tmp_path)).collect()}
    found = fetch_metadata(spark, str(tmp_path), lambda: (lambda key, timeout: (200, "{}")), sleep=lambda s: None)
    assert {r["imdb_id"] for r in found.collect()} == movies - done
