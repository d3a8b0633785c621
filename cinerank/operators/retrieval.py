"""Exact cosine retrieval of movies for query vectors.

Scoring multiplies every movie vector by every query vector.  The query
side is small and its size is checked: it is collected in blocks of at
most ``block_rows`` vectors, each block is broadcast once, and every
partition of movie vectors is multiplied by it with NumPy inside
``mapInArrow`` (one matrix product per Arrow batch, no per-row Python).
Top-k retrieval keeps only a local top-k per query and partition before
the single shuffle on the query key, where a window picks the final k.
Ties are broken by ``imdb_id`` ascending on both sides, so the result is
exact and independent of partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.vectors import EPS
from cinerank.session import ship_package

DEFAULT_BLOCK_ROWS = 4096
# Upper bound on the entries of one batch-by-block score matrix (float64).
_MAX_SCORE_CELLS = 4_000_000


def _unit_rows(mat: np.ndarray, eps: float) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", mat, mat))
    return mat / (norms + eps)[:, None]


def _query_blocks(queries: DataFrame, key: str, block_rows: int):
    """Yield (keys, unit matrix) blocks covering every query exactly once.

    A query table larger than one block is split into hash buckets on the
    key, so no block and no broadcast grows past ``block_rows`` vectors
    (up to bucket imbalance).
    """
    n = queries.count()
    if n == 0:
        return
    n_blocks = max(1, math.ceil(n / block_rows))
    for b in range(n_blocks):
        part = queries if n_blocks == 1 else queries.filter(
            F.pmod(F.xxhash64(key), F.lit(n_blocks)) == b)
        rows = part.select(key, "embedding").collect()
        if not rows:
            continue
        keys = [r[0] for r in rows]
        mat = np.asarray([r[1] for r in rows], dtype=np.float64)
        yield keys, mat


def _movie_matrix(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray]:
    ids = batch.column("imdb_id").to_numpy(zero_copy_only=False)
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return ids, flat.astype(np.float64).reshape(len(ids), dim)


def _slices(batch: pa.RecordBatch, n_queries: int):
    step = max(1, _MAX_SCORE_CELLS // max(1, n_queries))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def _key_arrow_type(queries: DataFrame, key: str) -> pa.DataType:
    dtype = dict(queries.dtypes)[key]
    return pa.int64() if dtype in ("bigint", "int") else pa.string()


def _prepare(queries: DataFrame, movies: DataFrame, key: str, dim: int):
    q = queries.filter(F.size("embedding") == dim).select(key, "embedding")
    m = movies.filter(F.size("embedding") == dim).select("imdb_id", "embedding")
    return q, m


def cosine_scores(queries: DataFrame, movies: DataFrame, key: str = "query_id",
                  dim: int = 384, eps: float = EPS,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every (query, movie) pair with ``sim`` = dot of the two unit vectors.

    ``queries`` has ``key`` and ``embedding``; ``movies`` has ``imdb_id`` and
    ``embedding``.  Vectors whose length is not ``dim`` are skipped.
    """
    q, m = _prepare(queries, movies, key, dim)
    ship_package(q.sparkSession)
    ktype = _key_arrow_type(q, key)
    spark_key = "bigint" if ktype == pa.int64() else "string"
    schema = f"{key} {spark_key}, imdb_id string, sim double"
    sc = q.sparkSession.sparkContext
    outs = []
    for keys, mat in _query_blocks(q, key, block_rows):
        bc = sc.broadcast((keys, _unit_rows(mat, eps)))

        def score(batches, bc=bc):
            qkeys, qunit = bc.value
            qk = pa.array(qkeys, type=ktype)
            for batch in batches:
                for part in _slices(batch, len(qkeys)):
                    ids, mm = _movie_matrix(part, dim)
                    if len(ids) == 0:
                        continue
                    s = _unit_rows(mm, eps) @ qunit.T
                    nq = len(qkeys)
                    yield pa.RecordBatch.from_arrays(
                        [qk.take(pa.array(np.tile(np.arange(nq), len(ids)))),
                         pa.array(np.repeat(ids, nq), pa.string()),
                         pa.array(s.reshape(-1), pa.float64())],
                        names=[key, "imdb_id", "sim"])
        outs.append(m.mapInArrow(score, schema))
    if not outs:
        return q.sparkSession.createDataFrame([], schema)
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def _local_top_k(s: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Candidate (query index, id, sim) rows that can be in a query's top k.

    Keeps every entry at or above each column's k-th largest value, so ties
    at the boundary survive for the exact tie-break later.
    """
    n, nq = s.shape
    if n <= k:
        rows, cols = np.nonzero(np.ones_like(s, dtype=bool))
    else:
        kth = np.partition(s, n - k, axis=0)[n - k]
        rows, cols = np.nonzero(s >= kth[None, :])
    return pd.DataFrame({"q": cols, "imdb_id": ids[rows], "sim": s[rows, cols]})


def _finish_top_k(cands: pd.DataFrame, k: int) -> pd.DataFrame:
    cands = cands.sort_values(["q", "sim", "imdb_id"], ascending=[True, False, True], kind="mergesort")
    return cands.groupby("q", sort=False).head(k)


def top_k_similar(queries: DataFrame, movies: DataFrame, k: int, key: str = "query_id",
                  dim: int = 384, eps: float = EPS,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The ``k`` most similar movies per query: ``key, imdb_id, sim, rank``.

    Order is ``sim`` descending, then ``imdb_id`` ascending; a query with k or
    fewer movies keeps all of them.
    """
    q, m = _prepare(queries, movies, key, dim)
    ship_package(q.sparkSession)
    ktype = _key_arrow_type(q, key)
    spark_key = "bigint" if ktype == pa.int64() else "string"
    schema = f"{key} {spark_key}, imdb_id string, sim double"
    sc = q.sparkSession.sparkContext
    outs = []
    for keys, mat in _query_blocks(q, key, block_rows):
        bc = sc.broadcast((keys, _unit_rows(mat, eps)))

        def local(batches, bc=bc):
            qkeys, qunit = bc.value
            parts = []
            for batch in batches:
                for part in _slices(batch, len(qkeys)):
                    ids, mm = _movie_matrix(part, dim)
                    if len(ids) == 0:
                        continue
                    parts.append(_local_top_k(_unit_rows(mm, eps) @ qunit.T, ids, k))
                    if sum(len(p) for p in parts) > 8 * k * len(qkeys):
                        parts = [_finish_top_k(pd.concat(parts, ignore_index=True), k)]
            if not parts:
                return
            top = _finish_top_k(pd.concat(parts, ignore_index=True), k)
            qk = pa.array(qkeys, type=ktype)
            yield pa.RecordBatch.from_arrays(
                [qk.take(pa.array(top["q"].to_numpy())),
                 pa.array(top["imdb_id"].to_numpy(), pa.string()),
                 pa.array(top["sim"].to_numpy(), pa.float64())],
                names=[key, "imdb_id", "sim"])
        outs.append(m.mapInArrow(local, schema))
    if not outs:
        return q.sparkSession.createDataFrame([], schema + ", rank int")
    cands = outs[0]
    for o in outs[1:]:
        cands = cands.unionByName(o)
    w = Window.partitionBy(key).orderBy(F.desc("sim"), F.asc("imdb_id"))
    ranked = cands.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)
