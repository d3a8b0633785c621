"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

Documents with equal sets of n-grams form one node.  The join treats nodes by
the size of their sets:

* Small sets enumerate their subsets of the size that two linked sets must
  share.  Sets that meet in such a subset are linked for certain, so a group
  of them needs one link each and no comparison.
* Large sets are found through inverted lists of their rarest n-grams.  Two
  linked sets have one of those in common.

The boundary is the largest size whose subsets cost no more than a list scan.

A list may hold very many near copies.  Its members are first compared with a
central one; most fall into one component.  Only pairs of members that are
still in different components can still be linked, so no link is missed.  Parity bits
of their n-grams rule out most of these before a pair is made: two sets differ
in at least as many n-grams as their bits do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.arrays import LOWER_ASCII, RollingHash, find_words, mix, row_ranges, text_slices
from cinerank.llm.components import connected_components
from cinerank.session import checkpoint_dir, ship_package

WORDS = 5

# Two sets are linked when 100 * common >= 80 * all.
PERCENT = 80

# Subsets that a small set may enumerate: about what scanning a list costs.
MAX_SUBSETS = 100

# Frequent n-grams that order the lists; they are broadcast (16 bytes each).
# Any order gives the same links, this one keeps common n-grams out of the lists.
MAX_FREQUENT = 500_000

# Hash ranges in which the n-grams of a set are counted.  The sum of the lesser
# counts bounds what two sets have in common, which spares most comparisons.
PROFILE = 256

# Bits that each tell whether an even or odd number of a set's n-grams fall on them.
PARITY_BITS = 512

# Marks the larger set of a pair in an index entry, above the bits of a node.
SECOND = 1 << 62

# Binary logarithm of the 64-bit words in the bitmap of wanted nodes (16 MB).
BITMAP_WORDS = 21


def least_common(a: int, b: int) -> int:
    """N-grams that sets of sizes ``a`` and ``b`` must share to be linked."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def _partners(size: int) -> range:
    """Sizes of the sets that a set of this size can be linked with."""
    return range(-(-PERCENT * size // 100), 100 * size // PERCENT + 1)


def _subset_count(size: int) -> int:
    return sum(math.comb(size, least_common(size, other)) for other in _partners(size))


SMALL = max(size for size in range(1, 40) if all(_subset_count(s) <= MAX_SUBSETS for s in range(1, size + 1)))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    for piece in text_slices(texts):
        rows = len(piece.offsets) - 1
        words = find_words(piece._replace(data=LOWER_ASCII[piece.data]))
        rolling = RollingHash(words.key)
        for first, last in zip(*row_ranges(words.row, rows)):
            width = min(WORDS, last - first)
            start = np.arange(first, last - width + 1) if width else np.zeros(0, dtype=np.int64)
            yield np.unique(rolling.of(start, start + width))


def _node(shingles: np.ndarray) -> int:
    """Key of a set, 62 bits: equal sets have equal keys."""
    return int(mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0]) >> 2


def _profile(shingles: np.ndarray) -> bytes:
    """How many n-grams fall into each of ``PROFILE`` hash ranges, up to 255."""
    counts = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=PROFILE)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _parity(shingles: np.ndarray) -> np.ndarray:
    """The parity bits of a set as 64-bit words."""
    counts = np.bincount((shingles >> np.uint64(40) & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _describe(docs: DataFrame) -> DataFrame:
    """A row per document (doc_id, size, node, profile, parity), and rows (shingle, seen) of repeated n-grams."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text")))
            n = len(sets)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "size": pa.array([len(s) for s in sets], pa.int32()),
                "node": pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                "profile": pa.array([_profile(s) if len(s) else None for s in sets], pa.binary()),
                "parity": pa.array([_parity(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                "shingle": pa.nulls(n, pa.int64()), "seen": pa.nulls(n, pa.int64())})
            distinct = {_node(s): s for s in sets}  # copies make one list entry
            keys, seen = np.unique(np.concatenate([*distinct.values(), np.zeros(0, np.uint64)]), return_counts=True)
            keys, seen = keys[seen > 1], seen[seen > 1]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.nulls(len(keys), pa.int64()), "size": pa.nulls(len(keys), pa.int32()),
                "node": pa.nulls(len(keys), pa.int64()), "profile": pa.nulls(len(keys), pa.binary()),
                "parity": pa.nulls(len(keys), pa.list_(pa.int64())),
                "shingle": pa.array(keys.view(np.int64)),
                "seen": pa.array(seen)})

    return docs.mapInArrow(describe, "doc_id long, size int, node long, profile binary, parity array<long>, shingle long, seen long")


def _index(docs: DataFrame, keys: np.ndarray, seen: np.ndarray) -> DataFrame:
    """Index entries of every document: the key of an n-gram or subset, and the member.

    A member is a node, with ``SECOND`` added where the set is the larger one
    of the pairs that a subset stands for.
    """
    shared = docs.sparkSession.sparkContext.broadcast((keys, seen))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = shared.value
        for batch in batches:
            key, member, done = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], set()
            for shingles in shingle_sets(batch.column("text")):
                n = len(shingles)
                if not n or (node := _node(shingles)) in done:
                    continue
                done.add(node)
                if n <= SMALL:
                    entries = [(hash_subset(part, n, other), node + SECOND * (other < n))
                               for other in _partners(n) if other <= SMALL
                               for part in combinations(shingles.tolist(), least_common(n, other))]
                    key.append(np.array([k for k, _ in entries], dtype=np.int64))
                    member.append(np.array([m for _, m in entries], dtype=np.int64))
                if _partners(n)[-1] > SMALL:
                    order = shingles
                    if len(frequent):
                        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                        order = shingles[np.argsort(np.where(frequent[at] == shingles, counts[at], 0), kind="stable")]
                    rare = order[:n - -(-PERCENT * n // 100) + 1]
                    key.append((rare | np.uint64(1)).view(np.int64))
                    member.append(np.full(len(rare), node))
            yield pa.RecordBatch.from_pydict({"key": pa.array(np.concatenate(key)),
                                              "member": pa.array(np.concatenate(member))})

    return docs.select("text").mapInArrow(index, "key long, member long")


def hash_subset(part: tuple[int, ...], size: int, other: int) -> int:
    """Key (even) of a subset for pairs of sets of two sizes, in any order."""
    sizes = (min(size, other) << 8) + max(size, other)
    values = np.array([sizes, *part], dtype=np.uint64)
    return int(RollingHash(values).of(np.array([0]), np.array([len(values)])).view(np.int64)[0]) & -2


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """N-gram sets of (at least) the nodes in ``wanted``: node, shingles.

    The wanted nodes are marked in a bitmap of fixed size that goes to the
    documents, so texts stay where they are.  Nodes that share a bit with a
    wanted one come along and are harmless.
    """
    bit = F.expr(f"shiftleft(1L, cast(shiftright(node, {BITMAP_WORDS}) & 63 as int))")
    marks = (wanted.select(F.col("node").bitwiseAND((1 << BITMAP_WORDS) - 1).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(1 << BITMAP_WORDS, dtype=np.int64)
    bitmap[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            found = {}
            for shingles in shingle_sets(batch.column("text")):
                node = _node(shingles) if len(shingles) else None
                if node is not None and bits[node & ((1 << BITMAP_WORDS) - 1)] >> (node >> BITMAP_WORDS & 63) & 1:
                    found[node] = shingles
            ends = np.cumsum([0] + [len(s) for s in found.values()], dtype=np.int32)
            values = np.concatenate([*found.values(), np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(list(found), pa.int64()),
                "shingles": pa.ListArray.from_arrays(pa.array(ends), pa.array(values))})

    return docs.select("text").mapInArrow(read, "node long, shingles array<long>").dropDuplicates(["node"])


def _plausible(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs (a, b) whose profiles allow enough n-grams in common."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, PROFILE)
                    for c in ("x", "y"))
            most = np.where((x == 255) | (y == 255), np.maximum(x, y).astype(np.int64) << 32, np.minimum(x, y)).sum(axis=1)
            sizes = batch.column("size_x").to_numpy().astype(np.int64) + batch.column("size_y").to_numpy()
            good = pa.array((100 + PERCENT) * most >= PERCENT * sizes)
            yield batch.select(["a", "b"]).filter(good)

    side = lambda node, name: profiles.select(F.col("node").alias(node), F.col("profile").alias(name),
                                              F.col("size").alias(f"size_{name}"))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInArrow(check, "a long, b long")


def _linked(docs: DataFrame, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    pairs = _plausible(pairs, profiles).checkpoint()
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    sets = _sets(docs, nodes)
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b").checkpoint())


def _may_link(size: str, other_size: str, parity: str, other_parity: str) -> Column:
    """Whether two sets can be linked by their sizes and parity bits."""
    both = F.col(size) + F.col(other_size)
    least = F.floor((PERCENT * both + 99 + PERCENT) / (100 + PERCENT))  # n-grams they must share
    bits = [F.bit_count(F.col(parity)[i].bitwiseXOR(F.col(other_parity)[i])) for i in range(PARITY_BITS // 64)]
    return ((100 * F.least(size, other_size) >= PERCENT * F.greatest(size, other_size))
            & (reduce(Column.__add__, bits) <= both - 2 * least))


def _unsettled(lists: DataFrame) -> DataFrame:
    """Members that may have an untried partner: those with the central one are tried, and so are all lists of two."""
    return lists.filter("length > 2 and node != pivot")


def _pairs(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near duplicates: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest doc_id that links lead to, the document
    itself included.  Documents without words (null texts too) have no
    n-grams and stand alone.  One row per input row, repeated ones included;
    rows without a doc_id take part, but name no component.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = _describe(docs).checkpoint()
    members = described.filter("size is not null").select("doc_id", "size", "node")
    frequent = (described.filter("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen"))
                .orderBy(F.desc("seen"), "shingle").limit(MAX_FREQUENT).toArrow())
    keys = frequent["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(keys)

    entries = _index(docs, keys[order], frequent["seen"].to_numpy()[order])
    one_list = Window.partitionBy("key")
    listed = (entries.withColumns({"pivot": F.min("member").over(one_list), "last": F.max("member").over(one_list)})
              .filter("pivot != last").select("key", "member", "pivot").distinct().checkpoint())

    # Small sets that meet in a subset are linked if one of them is the smaller set of its pairs.
    node = F.col("member").bitwiseAND(SECOND - 1)
    certain = (listed.filter((F.col("key") % 2 == 0) & (F.col("pivot") < SECOND))
               .select(node.alias("node"), "pivot").filter("node != pivot")
               .select(*_pairs("node", "pivot")).distinct())

    # A member whose neighbours by size are too far in size has no partner in the list.
    sizes = members.select("node", "size").distinct()
    by_size = one_list.orderBy("size", "node")
    near = lambda other: F.coalesce(
        100 * F.least("size", other) >= PERCENT * F.greatest("size", other), F.lit(False))
    # Text that only one copy holds takes places of common n-grams in its lists, so
    # the copy nearest to all others is the one that shares most lists for its size.
    shares = 100 * F.count("*").over(Window.partitionBy("node")) - (100 - PERCENT) * F.col("size")
    large = (listed.filter(F.col("key") % 2 != 0).select("key", F.col("member").alias("node")).join(sizes, "node")
             .withColumn("shares", shares)
             .withColumns({"smaller": F.lag("size").over(by_size), "larger": F.lead("size").over(by_size)})
             .filter(near("smaller") | near("larger"))
             .withColumns({"pivot": F.max_by("node", F.struct("shares", "node")).over(one_list),
                           "length": F.count("*").over(one_list)})
             .select("key", "node", "size", "pivot", "length").checkpoint())
    profiles = (described.filter("node is not null").join(large.select("node").distinct(), "node", "left_semi")
                .select("node", "size", "profile", "parity").dropDuplicates(["node"]).checkpoint())
    tried = large.filter("node != pivot").select(*_pairs("node", "pivot")).distinct()
    links = certain.unionByName(_linked(docs, tried, profiles)).checkpoint()
    groups = connected_components(links)

    # Every pair that is still apart has a member outside its list's main component.
    placed = (_unsettled(large).join(groups, "node", "left")
              .select("key", "node", "size", F.coalesce("component", "node").alias("component")))
    main = (placed.groupBy("key", "component").count()
            .groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    bits = profiles.select("node", "parity")
    outside = (placed.join(main, "key").filter("component != main").join(bits, "node")
               .select("key", F.col("node").alias("other"), F.col("size").alias("other_size"),
                       F.col("component").alias("other_component"), F.col("parity").alias("other_parity")))
    inside = placed.join(outside.select("key").distinct(), "key", "left_semi").join(bits, "node")
    apart = (outside.join(inside, "key")
             .filter((F.col("component") != F.col("other_component"))
                     & _may_link("size", "other_size", "parity", "other_parity"))
             .select(*_pairs("node", "other")).distinct())
    stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))  # stand for all links so far
    groups = connected_components(stars.unionByName(_linked(docs, apart, profiles)))

    named = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.filter("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.join(least, "component", "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))
