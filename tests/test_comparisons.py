"""Jobs that compare two versions or sides, against plain calculations."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from cinerank.operators.searchlog import search_outcome_daily, search_session_funnel
from cinerank.plans.updates import changed_lists


def test_candidate_lists_before_and_after_updates(spark):
    rng = np.random.default_rng(9)
    table = lambda vectors: spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "imdb_id string, embedding array<float>")
    vectors = lambda ids: {f"t{i}": rng.normal(size=384) for i in ids}
    before = vectors(range(40))
    after = before | vectors(range(5)) | vectors(range(40, 44))
    queries = vectors(range(6))
    frame = spark.createDataFrame([(int(q[1:]), v.tolist()) for q, v in queries.items()], "query_id bigint, embedding array<float>")
    cosine = lambda q, v: None if v is None else float(q @ v / np.linalg.norm(q) / np.linalg.norm(v))
    best = lambda q, movies: set(sorted(movies, key=lambda i: -cosine(q, movies[i]))[:7])
    expected = {}
    for name, q in queries.items():
        old, new = best(q, before), best(q, after)
        for i in old | new:
            expected[int(name[1:]), i] = ("kept" if i in old & new else "left" if i in old else "entered",
                                          cosine(q, before.get(i)), cosine(q, after.get(i)))
    found = {(r["query_id"], r["imdb_id"]): tuple(r)[2:] for r in changed_lists(frame, table(before), table(after), 7).collect()}
    assert found.keys() == expected.keys()
    for key, (change, *sims) in expected.items():
        assert found[key][0] == change and list(found[key][1:]) == pytest.approx(sims, abs=1e-5)
    assert {r["change"] for r in changed_lists(frame, table(before), table(before), 7).collect()} == {"kept"}


def test_search_outcomes_by_text_and_day(spark):
    item, none = '{"results":[{"id":"tt1"}]}', '{"results":[]}'
    rows = [("r1", " Top  Movies", 1, 200, item), ("r1", " Top  Movies", 1, 200, item), ("r2", "top movies", 1, 500, None),
            ("r2", "top movies", 2, 200, item), ("r3", "TOP movies ", 1, 200, none), ("r4", "x", 3, 200, item),
            ("r5", "x", 4, 200, item), ("r6", "  ", 1, 200, item), ("r7", "x", 1, 404, "gone")]
    log = spark.createDataFrame(rows, "request_id string, query_text string, attempt int, status int, body string").selectExpr(
        "*", "timestamp'2026-01-01 10:00:00' as received_at", "timestamp'2026-01-01 10:00:00' as logged_at")
    found = {r["text"]: tuple(r)[1:] for r in search_session_funnel(log).collect()}
    assert found == {"top movies": pytest.approx((3, 1 / 3, 1 / 3, 0, 1 / 3)), "x": pytest.approx((3, 0, 0, 1 / 3, 1 / 3))}
    day = search_outcome_daily(log).first()
    assert (day["n_requests"], day["n_ok"], day["n_no_results"], day["n_error"], day["n_fallback"]) == (7, 5, 1, 1, 1)
