"""Pack tokenized documents into as few fixed-length sequences as possible.

How documents combine depends on their lengths only, so the plan is made on
the length histogram, which has at most ``capacity`` entries however many
documents there are.  Filling sequences is a configuration linear program: a
variable per pattern (a multiset of lengths that fits), a constraint per
length (all its documents are placed), and as few patterns as possible.

Multiplicative weights solve it.  Every length has a price.  A knapsack
dynamic program finds, for each length, the dearest pattern that holds it;
those patterns are used for a share of what is left, and lengths that lag
behind become dearer.  Fractions are rounded down, and what remains is packed
best-fit, longest first.

The documents then take their places by length and rank within the length.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import checkpoint_dir, ship_package

CAPACITY = 2048
END_ID = 0

# Rounds of price changes, the share of a length's documents placed in each,
# and how strongly prices follow what lags behind.
ROUNDS = 24
STEP = 0.3
PRICE_STEP = 0.002

# Patterns used in a round are worth at least this share of the dearest one.
NEAR_BEST = 0.9999

# Documents of one length that one task numbers; longer lists are split.
RANKED_ROWS = 200_000

Pattern = tuple[int, ...]

# Splits a text into the units that the byte-pair merges stay within.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_byte_bpe(path: str):
    """Encoder of a byte-level BPE tokenizer file (JSON vocabulary in merge order).

    The vocabulary writes each byte as one printable character: printable
    Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    Added tokens are found in a text before it is split, and keep their ids.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    special = {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in vocabulary["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


def token_reader(path: str) -> Callable[[str], list[int]]:
    """Function from a text to the ids that the ``tokenizers`` library gives it without special tokens.

    The faster encoder does the work, but gives up on very long runs of white
    space, which then go to that library itself.
    """
    from tokenizers import Tokenizer

    fast = load_byte_bpe(path)
    exact = cache(lambda: Tokenizer.from_file(path))

    def read(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return exact().encode(text, add_special_tokens=False).ids

    return read


def _knapsack(price: np.ndarray, left: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Dearest filling of every space: its value and the last length put in."""
    lengths = np.flatnonzero(left > 0)
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    if len(lengths) == 0:
        return value, last
    prices = price[lengths]
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(int(lengths[0]), capacity + 1):
        gain = value[space - lengths[:fitting[space]]] + prices[:fitting[space]]
        best = int(gain.argmax())
        value[space], last[space] = gain[best], lengths[best]
    return value, last


def solve_configurations(counts: np.ndarray, rounds: int = ROUNDS) -> dict[Pattern, float]:
    """Approximate solution of the configuration program: pattern to its use.

    ``counts[n]`` is the number of documents of length n; the capacity is the
    last index.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.float64)
    price = np.arange(capacity + 1) / capacity
    use: dict[Pattern, float] = defaultdict(float)
    for _ in range(rounds):
        value, last = _knapsack(price, left >= 1, capacity)
        budget = left * STEP
        for length in np.flatnonzero(left >= 1)[::-1]:
            if price[length] + value[capacity - length] < NEAR_BEST * value[capacity]:
                continue  # no good pattern holds this length at these prices
            pattern, space = [int(length)], capacity - int(length)
            while last[space]:
                pattern.append(int(last[space]))
                space -= int(last[space])
            lengths, times = np.unique(pattern, return_counts=True)
            amount = float((budget[lengths] / times).min())
            if amount > 0:
                use[tuple(sorted(pattern, reverse=True))] += amount
                budget[lengths] -= amount * times
                left[lengths] -= amount * times
        share = np.divide(left, counts, out=np.zeros(capacity + 1), where=counts > 0)
        lag = share - share[counts > 0].mean() if (counts > 0).any() else share
        price *= np.exp(PRICE_STEP * lag)
    return use


def best_fit(counts: np.ndarray) -> dict[Pattern, int]:
    """Best-fit decreasing on a length histogram; equal sequences are handled together."""
    capacity = len(counts) - 1
    open_: list[dict[Pattern, int]] = [{} for _ in range(capacity + 1)]  # by free space
    for length in np.flatnonzero(counts)[::-1]:
        length, todo = int(length), int(counts[length])
        space = length
        while todo:
            while space <= capacity and not open_[space]:
                space += 1
            if space > capacity:
                each = min(capacity // length, todo)
                pattern, many = (length,) * each, todo // each
            else:
                pattern, free = open_[space].popitem()
                each = min(space // length, todo)
                many = min(free, todo // each)
                if free > many:
                    open_[space][pattern] = free - many
                pattern += (length,) * each
            room = open_[capacity - sum(pattern)]
            room[pattern] = room.get(pattern, 0) + many
            todo -= each * many
            space = length
    total: dict[Pattern, int] = defaultdict(int)
    for room in open_:
        for pattern, many in room.items():
            total[pattern] += many
    return total


def plan_sequences(counts: np.ndarray) -> dict[Pattern, int]:
    """Patterns and how often each is used, so that every document has a place."""
    left = counts.astype(np.int64).copy()
    plan: dict[Pattern, int] = defaultdict(int)
    for pattern, amount in sorted(solve_configurations(counts).items()):
        if many := int(amount):
            plan[pattern] += many
            np.subtract.at(left, list(pattern), many)
    for pattern, many in best_fit(left).items():
        plan[pattern] += many
    return plan


def _places(plan: dict[Pattern, int]) -> np.ndarray:
    """Rows (length, first rank, copies in a sequence, first sequence, offset), sorted.

    A row places a range of ranks of one length: consecutive ranks fill the
    copies of one sequence, then go on to the next sequence.
    """
    rows, rank, sequence = [], defaultdict(int), 0
    for pattern, many in sorted(plan.items(), reverse=True):
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            copies = pattern.count(length)
            rows.append((length, rank[length], copies, sequence, offset))
            rank[length] += copies * many
            offset += copies * length
        sequence += many
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                    text_col: str = "text", capacity: int = CAPACITY,
                    end_id: int = END_ID) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and an end id.  Only one longer than
    ``capacity`` is cut: into full pieces, with what is over in front.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_ids = token_reader(tokenizer_path)
        for batch in batches:
            ids_out, pieces, starts, lengths, sums = [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = array("I", read_ids(text.as_py() or ""))
                ids.append(end_id)
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                data = memoryview(np.frombuffer(ids, dtype=np.uint32).astype("<u4")).cast("B")
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:] if len(cuts) > 1 else [len(ids)])):
                    ids_out.append(doc_id)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(data[4 * start:4 * end]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids_out, pa.int64()), "piece": pa.array(pieces, pa.int32()),
                "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64())})

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    Returns the pieces of ``tokenize_pieces`` with ``sequence_id`` and
    ``offset``; the pieces of a sequence lie gapless from offset 0.  A null or
    empty text is a document of one token, the end id.  Repeated rows are
    packed as often as they occur, an empty table gives an empty result, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    pieces = tokenize_pieces(docs, tokenizer_path, id_col, text_col, capacity, end_id).checkpoint()

    # Lengths with many documents are numbered in several groups of bounded size.
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    groups = F.array(*[F.lit(int(n)) for n in 1 + counts // RANKED_ROWS])
    salted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"),
                                              F.element_at(groups, F.col("length").cast("int") + 1)))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    sizes = salted.groupBy("length", "part").count().orderBy("length", "part").collect()
    places = _places(plan_sequences(counts))

    # First rank of each group, and the places, as sorted arrays: both are
    # bounded by the capacity and the number of patterns, not by the documents.
    group_keys = np.array([(r["length"] << 32) + r["part"] for r in sizes], dtype=np.int64)
    before = np.array([r["count"] for r in sizes], dtype=np.int64)
    before = np.cumsum(before) - before
    first_of_length = {}
    for row, done in zip(sizes, before):
        first_of_length.setdefault(row["length"], done)
    group_first = before - np.array([first_of_length[r["length"]] for r in sizes], dtype=np.int64)
    shared = spark.sparkContext.broadcast((group_keys, group_first, places))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, firsts, table = shared.value
        order = (table[:, 0] << 40) + table[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            nth = (batch.column("nth").to_numpy() - 1
                   + firsts[np.searchsorted(keys, (length << 32) + batch.column("part").to_numpy())])
            _, first, copies, sequence, offset = table[
                np.searchsorted(order, (length << 40) + nth, side="right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
                + [pa.array(sequence + (nth - first) // copies),
                   pa.array(offset + (nth - first) % copies * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return salted.withColumn("nth", rank.cast("long")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
               "sequence_id long, offset long")
