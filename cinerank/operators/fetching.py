"""Enrich a key table from a lookup service, with bounded concurrency and retries.

Keys are spread over ``concurrency`` partitions, and each task works its
keys one after another through one client, so at most ``concurrency``
requests are in flight however many executors there are.  Each key gets
up to ``max_attempts`` tries; the wait after a failed try grows linearly
with the try number and depends on how it failed:

* HTTP 429: ``rate_limited_wait * n`` seconds, then retry;
* HTTP 500 or above: ``server_error_wait * n`` seconds, then retry;
* timeout, connection error, or a body that is not a JSON object:
  ``other_error_wait * n`` seconds, then retry;
* any other answer holding a JSON object, including an error object
  (``"Response": "False"``) or another 4xx status: stored, key done.

A key whose tries run out stores nothing and stays pending, so the next
run (``checkpoint.pending_fetch_ids``) asks for it again.  Spark may rerun
a task, so a request can be made more than once; callers store the
result before reading it again (see ``plans.fetch``) and should run with
speculation off.  The transport and the sleep function are injected, so
tests need no network and no waiting.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import ship_package

FETCH_SCHEMA = ("imdb_id string, raw string, status int, attempts int, "
                "fetched_at timestamp, error string")

# A transport takes a key and a timeout in seconds and returns
# ``(http_status, body_text)``; it raises on timeouts and network errors.
Transport = Callable[[str, float], tuple]


@dataclass(frozen=True)
class RetryPolicy:
    """Limits and waits of the fetch; defaults are the collection job's."""

    max_attempts: int = 5
    timeout: float = 40.0
    rate_limited_wait: float = 5.0
    server_error_wait: float = 3.0
    other_error_wait: float = 2.0


def fetch_one(key: str, transport: Transport, policy: RetryPolicy,
              sleep: Callable[[float], None] = time.sleep) -> dict:
    """Try one key; return its stored body (or None), last status and tries."""
    status, error = None, None
    for n in range(1, policy.max_attempts + 1):
        try:
            status, body = transport(key, policy.timeout)
        except Exception as exc:  # timeouts and network errors are retried
            status, error = None, type(exc).__name__
            sleep(policy.other_error_wait * n)
            continue
        if status == 429:
            error = "rate limited"
            sleep(policy.rate_limited_wait * n)
            continue
        if status is not None and status >= 500:
            error = "server error"
            sleep(policy.server_error_wait * n)
            continue
        try:
            parsed = json.loads(body)
        except (TypeError, ValueError):
            parsed = None
        if not isinstance(parsed, dict):
            error = "not a JSON object"
            sleep(policy.other_error_wait * n)
            continue
        return {"raw": body, "status": status, "attempts": n, "error": None}
    return {"raw": None, "status": status, "attempts": policy.max_attempts, "error": error}


def fetch_records(ids: DataFrame, transport_factory: Callable[[], Transport],
                  policy: RetryPolicy = RetryPolicy(), concurrency: int = 20,
                  sleep: Callable[[float], None] = time.sleep, key: str = "imdb_id") -> DataFrame:
    """One row per key: stored body (null if tries ran out), status, tries, time.

    ``transport_factory`` is called once per task on the executor, so a
    client with its connection pool is built there, never shipped.
    """
    ship_package(ids.sparkSession)

    def run(frames):
        transport = transport_factory()
        for frame in frames:
            rows = []
            for k in frame[key]:
                res = fetch_one(k, transport, policy, sleep)
                rows.append({"imdb_id": k, "raw": res["raw"], "status": res["status"],
                             "attempts": res["attempts"],
                             "fetched_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                             "error": res["error"]})
            out = pd.DataFrame(rows, columns=["imdb_id", "raw", "status", "attempts",
                                              "fetched_at", "error"])
            yield out.astype({"status": "Int32", "attempts": "Int32"})

    spread = ids.select(F.col(key).alias(key)).repartition(concurrency)
    return spread.mapInPandas(run, FETCH_SCHEMA)


def answered(fetched: DataFrame) -> DataFrame:
    """Stored records of the answered keys: ``imdb_id, fetched_at, raw``."""
    return fetched.filter(F.col("raw").isNotNull()).select("imdb_id", "fetched_at", "raw")
