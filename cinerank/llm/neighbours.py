"""Approximate nearest neighbours on shifted Hilbert curves.

Vectors are projected to a few dimensions in several ways and shifted; a
Hilbert curve then orders each projection so that near points mostly get near
keys.  Every ordering is range-partitioned in Spark and cut into segments of
equal length.  A query is compared with all vectors of the segments around its
own key; each segment reports its best ones, and the best of all orderings
stay.  Scores are exact cosines of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import checkpoint_dir, ship_package

# Orderings, projected dimensions and bits for each.
CURVES = 6
DIMENSIONS = 4
BITS = 10

# Segments that an ordering is cut into, and how many on each side of a query's are searched.
SEGMENTS = 16
REACH = 2

# Query vectors compared at a time.
BLOCK = 1024


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions of integer points (rows) along the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations of every level, from the coarsest down
        low = q - 1
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


def _curve_keys(unit: np.ndarray, curve: int) -> np.ndarray:
    """Keys of unit vectors on one shifted curve."""
    rng = np.random.default_rng(curve)
    axes, _ = np.linalg.qr(rng.standard_normal((unit.shape[1], min(DIMENSIONS, unit.shape[1]))))
    spread = unit @ axes * np.sqrt(unit.shape[1]) / 8 + 0.5 + rng.uniform(-0.1, 0.1, axes.shape[1])
    return hilbert_keys(np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    ``is_query`` is a condition on ``vec_id``.  Nearness is the cosine, in
    double precision; ties go to the smaller id, and a query is no neighbour
    of its own id.  Several rows of one id are one neighbour, as near as the
    nearest of them.  Rows with a null id, a null, empty or zero vector, or one
    with null or non-finite components take no part, nor do vectors whose size
    is not the most frequent one.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    value = F.col(vector_col).cast("array<double>")
    clean = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), value.alias("vector"))
             .filter("vec_id is not null and size(vector) > 0")
             .filter(F.forall("vector", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
                     & F.exists("vector", lambda v: v != 0)))
    size = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    clean = clean.filter(F.size("vector") == (size["n"] if size else 0))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = _matrix(batch.column("vector"))
            points /= np.linalg.norm(points, axis=1)[:, None]
            for curve in range(CURVES):
                yield pa.RecordBatch.from_pydict({
                    "curve": pa.array(np.full(len(batch), curve, dtype=np.int32)),
                    "key": pa.array(_curve_keys(points, curve)),
                    "vec_id": batch.column("vec_id"), "vector": batch.column("vector")})

    keyed = clean.mapInArrow(order, "curve int, key long, vec_id long, vector array<double>")
    # Segments hold about equally many vectors: their borders are quantiles of the keys.
    borders = keyed.groupBy("curve").agg(F.percentile_approx(
        "key", [i / SEGMENTS for i in range(1, SEGMENTS)], 10_000).alias("borders"))
    placed = (keyed.join(F.broadcast(borders), "curve")
              .withColumn("segment", F.size(F.filter("borders", lambda b: b < F.col("key")))).drop("borders", "key"))
    queries = (placed.filter(is_query).withColumn("segment", F.explode(F.sequence(
        F.col("segment") - REACH, F.col("segment") + REACH))).filter(F.col("segment").between(0, SEGMENTS - 1)))
    slots = max(1, clean.count() // 20_000)  # a segment is compared in pieces of bounded size
    piece = F.pmod(F.xxhash64("vec_id"), F.lit(slots)).cast("int")
    candidates = placed.withColumn("piece", piece)
    queries = queries.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))).select(
        *[F.col(c).alias(f"query_{c}") for c in ("curve", "segment", "piece", "vec_id", "vector")])

    def compare(left, right):
        ids, asked = right.column("vec_id").to_numpy(), left.column("query_vec_id").to_numpy()
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(ids) and len(asked):
            order = np.argsort(ids, kind="stable")
            points = _matrix(right.column("vector").combine_chunks())[order]
            wanted = _matrix(left.column("query_vector").combine_chunks())
            ids, starts = np.unique(ids[order], return_index=True)  # rows of one id are one neighbour
            points = points / np.linalg.norm(points, axis=1)[:, None]
            wanted = wanted / np.linalg.norm(wanted, axis=1)[:, None]
            for first in range(0, len(asked), BLOCK):
                own = asked[first:first + BLOCK]
                scores = wanted[first:first + BLOCK] @ points.T
                if len(starts) < len(points):
                    scores = np.maximum.reduceat(scores, starts, axis=1)
                scores[own[:, None] == ids] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                score = np.take_along_axis(scores, best, axis=1)
                good = np.isfinite(score)
                out[0].append(np.repeat(own, best.shape[1])[good.ravel()])
                out[1].append(ids[best][good])
                out[2].append(score[good])
        return pa.table({"query_id": np.concatenate(out[0]), "vec_id": np.concatenate(out[1]),
                         "score": np.concatenate(out[2])})

    keys = ("curve", "segment", "piece")
    found = (queries.groupBy(*[f"query_{c}" for c in keys]).cogroup(candidates.groupBy(*keys))
             .applyInArrow(compare, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
