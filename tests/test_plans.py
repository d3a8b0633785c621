"""Shapes of physical plans: pushdown, pruning, and no all-pairs or global steps."""

from __future__ import annotations

import contextlib
import io

from cinerank.operators import responses as rs
from cinerank.plans.catalog import enriched_table
from cinerank.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_catalog_filters_and_columns_reach_the_scans(spark, small_dir):
    text = _formatted(enriched_table(spark, small_dir))
    assert "EqualTo(titleType,movie)" in text
    assert "GreaterThanOrEqual(numVotes,1000)" in text
    for unused in ("originalTitle", "isAdult", "endYear", "runtimeMinutes"):
        assert f"{unused}:" not in text


def test_request_outcomes_shuffle_once_on_the_request(spark, small_dir):
    plan = _plan(rs.pick_response(Tables(spark, small_dir).search_responses))
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(request_id" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_search_results_have_no_all_pairs_step(spark, small_dir):
    plan = _plan(rs.search_titles(Tables(spark, small_dir).search_responses))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan
    # Items are ranked within their request's row, after the one shuffle on request_id.
    assert plan.count("Exchange") == 1 and "Window" not in plan
