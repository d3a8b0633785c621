"""Removal of passages that repeat across documents, with phrase automata.

A word is removed if a window of 50 words that covers it also starts in a
document with a smaller id.

Each window picks an anchor phrase within itself, by content alone, so equal
windows pick the same place; consecutive windows with one anchor form a run.
Runs meet by anchor.  Where all runs of an anchor are equal, the passage is
confirmed as it is.  Where they differ, their words go to the shard of the
anchor.  A shard compiles an Aho-Corasick automaton of its windows, each with
the earliest document that holds it, and streams the runs of all documents
through it to locate every occurrence.  So a text passes only the automata
whose phrases it holds, and the work grows with the corpus, not its square.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.arrays import SLICE_BYTES, RollingHash, find_words, row_ranges, text_slices
from cinerank.llm.suffixes import Runs, find_runs
from cinerank.session import checkpoint_dir, ship_package

# Words in a window and in its anchor phrase.
WORDS = 50
ANCHOR = 20

# A window enters the automaton as this many symbols, each a hash of consecutive words.
SYMBOLS = 5
SYMBOL_WORDS = WORDS // SYMBOLS

# A symbol is written as this many 8-bit characters.  An automaton searches the branches
# of a node one by one, so a small alphabet keeps it fast however many windows it holds.
SYMBOL_CHARS = 5

# Runs that one automaton is compiled from, about; an anchor's runs stay together.
SHARD_RUNS = 500

# Binary logarithm of the 64-bit words in the bitmap of wanted runs (16 MB).
BITMAP_WORDS = 21

_NULL_ID = -(1 << 63)


def _slice_runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Runs, np.ndarray, np.ndarray]]:
    """Word hashes of a stretch of text, its runs, and their document and place.

    A place holds the first word's number, a checksum that tells apart texts
    under one id, and the number of windows.
    """
    ids = batch.column("doc_id").to_numpy()
    for piece in text_slices(batch.column("text")):
        rows = len(piece.offsets) - 1
        sums = np.array([zlib.crc32(piece.data[a:b]) & 0x1FFFFFF
                         for a, b in zip(piece.offsets, piece.offsets[1:])], dtype=np.int64)
        words = find_words(piece)
        offsets = np.append(row_ranges(words.row, rows)[0], len(words.row))
        for begin in range(0, max(len(words.key), 1), SLICE_BYTES):
            keys = words.key[begin:begin + SLICE_BYTES + WORDS - 1]
            runs = find_runs(keys, np.clip(offsets - begin, 0, len(keys)), WORDS, ANCHOR)
            first = runs.start + begin - offsets[runs.row]
            yield keys, runs, ids[piece.first_row + runs.row], (first << 32) | (sums[runs.row] << 7) | runs.count


def _earliest(runs: Runs, ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs in order of text and document, and the first run with the same text for each."""
    order = np.lexsort((place, ids, runs.text))
    text = runs.text[order]
    new = np.append(True, text[1:] != text[:-1])[:len(text)]
    return order, order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(text) else order


def find_entries(docs: DataFrame) -> DataFrame:
    """A row for every run: anchor, text, doc_id, place.

    Runs that repeat one of a smaller id in the same slice are settled at
    once: they have a text of 0 and an anchor that spreads them.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, runs, ids, place in _slice_runs(batch):
                order, first = _earliest(runs, ids, place)
                done = ids[order] != ids[first]
                text, place = runs.text[order], place[order]
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(np.where(done, text ^ (place * 0x5851F42D4C957F2D), runs.anchor[order])),
                    "text": pa.array(np.where(done, 0, text)), "doc_id": pa.array(ids[order]),
                    "place": pa.array(place)})

    return docs.mapInArrow(entries, "anchor long, text long, doc_id long, place long")


def _run_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Words of (at least) the wanted runs, hashed: anchor, doc_id, place, words.

    Wanted runs are marked in a bitmap of fixed size that goes to the documents.
    """
    bit = F.expr(f"shiftleft(1L, cast(shiftright(text, {BITMAP_WORDS}) & 63 as int))")
    marks = (wanted.select(F.col("text").bitwiseAND((1 << BITMAP_WORDS) - 1).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(1 << BITMAP_WORDS, dtype=np.int64)
    bitmap[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for keys, runs, ids, place in _slice_runs(batch):
                order, first = _earliest(runs, ids, place)
                order = order[ids[order] == ids[first]]
                text = runs.text[order]
                order = order[bits[text & ((1 << BITMAP_WORDS) - 1)] >> (text >> BITMAP_WORDS & 63) & 1 == 1]
                raw = keys.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(runs.anchor[order]), "doc_id": pa.array(ids[order]),
                    "place": pa.array(place[order]),
                    "words": pa.array([raw[8 * s:8 * (s + c + WORDS - 1)] for s, c in
                                       zip(runs.start[order].tolist(), runs.count[order].tolist())], pa.binary())})

    return docs.mapInArrow(words, "anchor long, doc_id long, place long, words binary")


def locate_repeats(runs: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int]]:
    """Windows of the runs (doc_id, place, words) that a smaller doc_id holds too: doc_id, place."""
    automaton = ahocorasick.Automaton()
    size = SYMBOLS * SYMBOL_CHARS
    streams = []
    for doc_id, place, words in sorted(runs, reverse=True):  # the smallest owner of a window is stored last
        keys = np.frombuffer(words, dtype=np.uint64)
        at = np.arange(len(keys) - SYMBOL_WORDS + 1)
        symbols = RollingHash(keys).of(at, at + SYMBOL_WORDS).view(np.uint8).reshape(-1, 8)[:, :SYMBOL_CHARS]
        for phase in range(SYMBOL_WORDS):  # windows that start at phase, phase + 10, ...
            stream = symbols[phase::SYMBOL_WORDS].tobytes().decode("latin-1")
            for i in range(0, len(stream) - size + 1, SYMBOL_CHARS):
                automaton.add_word(stream[i:i + size], doc_id)
            if len(stream) >= size:
                streams.append((doc_id, place, phase, stream))
    if not streams:
        return
    automaton.make_automaton()
    for doc_id, place, phase, stream in streams:
        for end, owner in automaton.iter(stream):
            symbol, between = divmod(end - size + 1, SYMBOL_CHARS)
            if owner < doc_id and not between:
                first = phase + symbol * SYMBOL_WORDS
                yield doc_id, (place & ~0x7F) + (first << 32) + 1


def _stream_shards(runs: DataFrame) -> DataFrame:
    """Repeats found by the automata of a partition's runs, which come sorted by anchor.

    Of runs with equal words only those of the smallest document count: the
    others are repeats as a whole, which the join on the anchor has settled.
    """
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = {}, None
        for batch in batches:
            for anchor, doc_id, place, words in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last and len(held) >= SHARD_RUNS:
                    yield found(held)
                    held = {}
                last = anchor
                owner, places = held.get(words, (None, None))
                if owner is None or doc_id < owner:
                    held[words] = doc_id, [place]
                elif doc_id == owner:
                    places.append(place)
        yield found(held)

    def found(held: dict[bytes, tuple[int, list[int]]]) -> pa.RecordBatch:
        pairs = list(locate_repeats([(doc_id, place, words) for words, (doc_id, places) in held.items()
                                     for place in places]))
        return pa.RecordBatch.from_pydict({"doc_id": pa.array([d for d, _ in pairs], pa.int64()),
                                           "place": pa.array([p for _, p in pairs], pa.int64())})

    return runs.mapInArrow(stream, "doc_id long, place long")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the passages that documents with smaller ids hold.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and
    ``kept``, the words that stay, joined by spaces.  A null text has no words.
    Rows with equal ids do not count against each other; null ids count as the
    smallest.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL_ID)).alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    same_text, same_anchor = Window.partitionBy("anchor", "text"), Window.partitionBy("anchor")
    whole = (F.col("text") == 0) | (F.col("doc_id") > F.min("doc_id").over(same_text))
    several = F.min("text").over(same_anchor) != F.max("text").over(same_anchor)
    compared = (find_entries(docs).withColumns({"whole": whole, "several": several})
                .filter("whole or several").select("text", "doc_id", "place", "whole").checkpoint())
    parts = _stream_shards(_run_words(docs, compared.filter("not whole").select("text"))
                           .repartition("anchor").sortWithinPartitions("anchor"))
    places = compared.filter("whole").select("doc_id", "place").unionByName(parts)
    tag = F.shiftright("place", 7).bitwiseAND(0x1FFFFFF)
    spans = places.groupBy("doc_id", tag.alias("tag")).agg(F.collect_set("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                words = text.as_buffer().to_pybytes().split()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                if places.is_valid:
                    place = places.values.to_numpy()
                    np.add.at(change, place >> 32, 1)
                    np.add.at(change, (place >> 32) + (place & 0x7F) + WORDS - 1, -1)
                stays = np.cumsum(change[:-1]) == 0
                sizes.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(compress(words, stays.tolist())))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                "kept": pa.array([k.decode() for k in kept], pa.string())})

    tagged = docs.withColumn("tag", F.crc32(F.col("text").cast("binary")).bitwiseAND(0x1FFFFFF))
    return (tagged.join(spans, ["doc_id", "tag"], "left").select("doc_id", "text", "places")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
            .withColumn("doc_id", F.when(F.col("doc_id") != _NULL_ID, F.col("doc_id"))))
