"""Approximate cosine search with an inverted-file (IVF) index that is stored once.

Spark ML's k-means puts every movie into one of about sqrt(n) lists; on unit
vectors squared Euclidean distance orders like cosine distance.  The stored
table is partitioned by list, so a search reads only the lists it probes.

A query probes its nearest lists, in order, until they hold enough movies, and
is scored exactly against those.  Ties break by ``imdb_id``.  Returned
similarities are exact; only a near neighbour in an unprobed list can be missed.

``similar_pairs`` makes every movie a query.  Movies go to the lists they
probe, and large lists are cut into blocks of bounded size, so that no task
holds more than one block however the vectors are spread.

Only the centroids and list sizes (about sqrt(n) rows) and one block of queries
at a time reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions.vectors import EPS, l2_norm
from cinerank.operators.retrieval import (DEFAULT_BLOCK_ROWS, _finish_top_k, _key_arrow_type, _local_top_k,
                                          _movie_matrix, _prepare, _query_blocks, _unit_rows)
from cinerank.session import checkpoint_dir, ship_package
from cinerank.sources.files import latest_stage, stage_path, write_stage

# Movies, and queries, that one block of a list holds.
BLOCK_ROWS = 4096

# Movies that place the centroids: at most, or fifty for each list if that is more.  All movies are in the index.
TRAINING_ROWS = 50_000

# Movies that ``similar_pairs`` compares each movie with, besides the rest of the last list.
MOST_COMPARED = 4096


class IvfIndex:
    """Centroids, list sizes and the movie table: ``list``, ``imdb_id``, ``embedding``."""

    def __init__(self, centroids: np.ndarray, sizes: np.ndarray, movies: DataFrame):
        self.centroids = centroids
        self.sizes = sizes
        self.movies = movies

    def save(self, stage: str) -> "IvfIndex":
        """Store the index as stage tables, and return it as stored."""
        spark = self.movies.sparkSession
        (self.movies.repartition("list").write.partitionBy("list").parquet(stage_path(spark, f"{stage}/lists")))
        rows = [(i, c.tolist(), int(n)) for i, (c, n) in enumerate(zip(self.centroids, self.sizes))]
        write_stage(spark.createDataFrame(rows, "list int, centroid array<double>, size long"), f"{stage}/centroids")
        return load_ivf(spark, stage)


def load_ivf(spark: SparkSession, stage: str) -> IvfIndex | None:
    """The index stored under a stage name, if it is complete."""
    centroids, lists = (latest_stage(spark, f"{stage}/{part}") for part in ("centroids", "lists"))
    if not (centroids and lists):
        return None
    rows = spark.read.parquet(centroids).orderBy("list").collect()
    movies = spark.read.schema("imdb_id string, embedding array<float>, list int").parquet(lists)
    return IvfIndex(np.array([r["centroid"] for r in rows]), np.array([r["size"] for r in rows]), movies)


def build_ivf(movies: DataFrame, dim: int = 384, n_lists: int | None = None, seed: int = 0, max_iter: int = 10,
              eps: float = EPS) -> IvfIndex:
    """Put every movie into a list, about sqrt(movies) lists by default.

    K-means places the lists' centroids on the movies' unit vectors, or on
    those of a sample by id where there are more than ``TRAINING_ROWS``.
    """
    checkpoint_dir(movies.sparkSession)
    ship_package(movies.sparkSession)
    # Stored once: k-means passes over its input many times, and a norm inside the
    # expression of the unit vector would be computed again for each of its values.
    m = (movies.filter(F.size("embedding") == dim)
         .select("imdb_id", "embedding", l2_norm(F.col("embedding")).alias("norm")).checkpoint())
    count = m.count()
    n_lists = n_lists or max(1, round(math.sqrt(count)))
    share = max(TRAINING_ROWS, 50 * n_lists) / max(1, count)
    training = m if share >= 1 else m.filter(F.pmod(F.xxhash64("imdb_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    unit = F.transform("embedding", lambda x: x.cast("double") / (F.col("norm") + F.lit(eps)))
    feats = training.select(array_to_vector(unit).alias("_v")).persist(StorageLevel.MEMORY_AND_DISK)
    km = KMeans(k=n_lists, seed=seed, maxIter=max_iter, featuresCol="_v").fit(feats)
    feats.unpersist()
    centroids = _unit_rows(np.asarray(km.clusterCenters(), dtype=np.float64), eps)
    shared = m.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, vectors = _movie_matrix(batch, dim)
            nearest = (_unit_rows(vectors, eps) @ shared.value.T).argmax(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("imdb_id"), batch.column("embedding"), pa.array(nearest)],
                                             names=["imdb_id", "embedding", "list"])

    tagged = m.select("imdb_id", "embedding").mapInArrow(assign, "imdb_id string, embedding array<float>, list int").checkpoint()
    sizes = np.zeros(len(centroids), dtype=np.int64)
    for r in tagged.groupBy("list").count().collect():
        sizes[r["list"]] = r["count"]
    return IvfIndex(centroids, sizes, tagged)


def _probes(unit: np.ndarray, centroids: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """Boolean (queries x lists): each query's nearest lists, up to the one that completes ``least`` movies."""
    order = np.argsort(-(unit @ centroids.T), axis=1, kind="stable")
    before = np.cumsum(sizes[order], axis=1) - sizes[order]
    mask = np.zeros(order.shape, dtype=bool)
    np.put_along_axis(mask, order, before < least, axis=1)
    return mask


def ivf_top_k(queries: DataFrame, index: IvfIndex, k: int, key: str = "query_id",
              dim: int = 384, min_candidates: int | None = None,
              eps: float = EPS, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """About the ``k`` most similar movies per query: ``key, imdb_id, sim, rank``.

    A query is scored against ``min_candidates`` movies or more; the default
    is twelve times ``k``, or a twentieth of all movies if that is more.
    """
    least = min_candidates or max(12 * k, int(0.05 * index.sizes.sum()))
    q, _ = _prepare(queries, index.movies, key, dim)
    ship_package(q.sparkSession)
    ktype = _key_arrow_type(q, key)
    schema = f"{key} {'bigint' if ktype == pa.int64() else 'string'}, imdb_id string, sim double"
    found = q.sparkSession.createDataFrame([], schema)
    for keys, mat in _query_blocks(q, key, block_rows):
        unit = _unit_rows(mat, eps)
        probes = _probes(unit, index.centroids, index.sizes, least)
        shared = q.sparkSession.sparkContext.broadcast((keys, unit, probes))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            qkeys, qunit, probe = shared.value
            parts = []
            for batch in batches:
                ids, vectors = _movie_matrix(batch, dim)
                lists, unit_rows = batch.column("list").to_numpy(), _unit_rows(vectors, eps)
                for one in np.unique(lists):
                    qs, rows = np.flatnonzero(probe[:, one]), np.flatnonzero(lists == one)
                    if len(qs):
                        top = _local_top_k(unit_rows[rows] @ qunit[qs].T, ids[rows], k)
                        top["q"] = qs[top["q"].to_numpy()]
                        parts.append(top)
                if sum(map(len, parts)) > 8 * k * len(qkeys):
                    parts = [_finish_top_k(pd.concat(parts, ignore_index=True), k)]
            if parts:
                top = _finish_top_k(pd.concat(parts, ignore_index=True), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(qkeys, type=ktype).take(pa.array(top["q"].to_numpy())),
                     pa.array(top["imdb_id"].to_numpy(), pa.string()), pa.array(top["sim"].to_numpy(), pa.float64())],
                    names=[key, "imdb_id", "sim"])

        probed = index.movies.filter(F.col("list").isin(np.flatnonzero(probes.any(axis=0)).tolist()))
        found = found.unionByName(probed.mapInArrow(search, schema))
    best = Window.partitionBy(key).orderBy(F.desc("sim"), F.asc("imdb_id"))
    return found.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k)


def least_compared(movies: int, k: int) -> int:
    """Movies that each of ``movies`` is compared with, at least, to find ``k`` similar ones."""
    return max(50 * k, min(int(movies ** 0.75), MOST_COMPARED))


def similar_pairs(index: IvfIndex, k: int = 10, min_candidates: int | None = None, dim: int = 384,
                  eps: float = EPS) -> DataFrame:
    """About the ``k`` movies most similar to every movie: ``imdb_id, similar_id, similarity``.

    No movie is similar to itself.  Each is compared with ``min_candidates``
    others or more; the default is fifty times ``k``, or the table's size to
    the power 3/4 if that is more, up to ``MOST_COMPARED``: from there on the
    work grows with the table.
    """
    least = min_candidates or least_compared(int(index.sizes.sum()), k)
    spark = index.movies.sparkSession
    ship_package(spark)
    lists = spark.sparkContext.broadcast((index.centroids, index.sizes))
    # A query meets itself in its own list, so it needs one movie more.
    probe = lambda batch: _probes(_unit_rows(_movie_matrix(batch, dim)[1], eps), *lists.value, least + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(lists.value[1]), dtype=np.int64)
        for batch in batches:
            totals += probe(batch).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals), dtype=np.int32)), pa.array(totals)],
                                         names=["list", "queries"])

    asked = np.zeros(len(index.sizes), dtype=np.int64)
    for r in index.movies.mapInArrow(count, "list int, queries long").groupBy("list").sum("queries").collect():
        asked[r[0]] = r[1]
    blocks = spark.sparkContext.broadcast([np.maximum(1, -(-n // BLOCK_ROWS)) for n in (index.sizes, asked)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every movie as a member of its list's blocks, and as a query of those it probes."""
        of_members, of_queries = blocks.value
        for batch in batches:
            spread = batch.column("spread").to_numpy()
            own = batch.column("list").to_numpy()
            asking, probed = np.nonzero(probe(batch))
            for is_query, row, one, other, fixed in (
                    (False, np.arange(len(own)), own, of_queries, of_members), (True, asking, probed, of_members, of_queries)):
                copies = other[one]
                each = np.repeat(np.arange(len(row)), copies)
                nth = np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)
                home = (spread[row] % fixed[one])[each]
                member, query = (nth, home) if is_query else (home, nth)
                for begin in range(0, len(each), BLOCK_ROWS):
                    part = slice(begin, begin + BLOCK_ROWS)
                    rows = pa.array(row[each[part]])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(one[each[part]].astype(np.int32)), pa.array(member[part].astype(np.int32)),
                         pa.array(query[part].astype(np.int32)), pa.array([is_query] * len(rows), pa.bool_()),
                         batch.column("imdb_id").take(rows), batch.column("embedding").take(rows)],
                        names=["list", "member", "query", "asks", "imdb_id", "embedding"])

    def compare(table: pa.Table) -> pa.Table:
        sides = []
        for asks in (True, False):
            side = table.filter(pc.equal(table["asks"], asks)).combine_chunks()
            batch = side.select(["imdb_id", "embedding"]).to_batches()
            sides.append(_movie_matrix(batch[0], dim) if batch else (np.zeros(0, object), np.zeros((0, dim))))
        (queries, x), (ids, y) = sides
        scores = _unit_rows(y, eps) @ _unit_rows(x, eps).T
        scores[ids[:, None] == queries[None, :]] = -np.inf
        top = _finish_top_k(_local_top_k(scores, ids, k), k) if scores.size else pd.DataFrame(
            {"q": np.zeros(0, int), "imdb_id": [], "sim": np.zeros(0)})
        top = top[top["sim"] > -np.inf]
        return pa.table({"imdb_id": pa.array(queries[top["q"].to_numpy()], pa.string()),
                         "similar_id": pa.array(top["imdb_id"].to_numpy(), pa.string()),
                         "similarity": pa.array(top["sim"].to_numpy(), pa.float64())})

    dealt = (index.movies.withColumn("spread", F.abs(F.xxhash64("imdb_id") % 1_000_003))
             .mapInArrow(deal, "list int, member int, query int, asks boolean, imdb_id string, embedding array<float>"))
    pairs = (dealt.groupBy("list", "member", "query")
             .applyInArrow(compare, "imdb_id string, similar_id string, similarity double"))
    best = Window.partitionBy("imdb_id").orderBy(F.desc("similarity"), "similar_id")
    return pairs.withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= k).drop("_n")
