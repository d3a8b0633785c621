"""Exact removal of repeated byte strings with sampled, range-partitioned suffixes.

A byte is removed if a 100-byte string that covers it also starts earlier, in
a document with a smaller id or before in the same one.

Sorting the suffix of every byte would move a hundred times the text.  Instead
each 100-byte window picks an anchor within itself, by content alone: equal
windows pick the same place.  Consecutive windows with one anchor form a run,
so one entry stands for about thirty suffixes.  Entries are range-partitioned
by the bytes their anchor leads with, using splitters from a sample of the
documents, and sorted, so equal ones lie side by side:

* Runs with equal text repeat as a whole; all but the earliest are removed.
* Runs that share an anchor but differ further out overlap in part.  Their
  texts are range-partitioned the same way, and each bucket sorts the suffixes
  of their windows with a multikey quicksort, eight bytes a key.

Repeats within a slice of text are settled before anything is shuffled, so a
passage that very many documents share does not pile up in one bucket.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.arrays import SLICE_BYTES, RollingHash, mix, text_slices
from cinerank.session import checkpoint_dir, ship_package
from cinerank.sources.files import write_stage

# Length of the strings whose repeats are removed, and of the anchors in them.
LENGTH = 100
ANCHOR = 40

# Text bytes whose runs are found at a time.
BLOCK_BYTES = 256 << 10

# Documents that the splitters are sampled from, for each range of suffixes.
SAMPLED_DOCS = 20

# Run texts that a bucket sorts at a time.
BUCKET_RUNS = 20_000

# Binary logarithm of the 64-bit words in the bitmap of wanted runs (16 MB).
BITMAP_WORDS = 21

_NULL_ID = -(1 << 63)
_POSITION = np.uint64(SLICE_BYTES * 2 - 1)


class Runs(NamedTuple):
    """Runs of a slice: row, first window, number of windows, anchor key and text key."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    text: np.ndarray


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` consecutive ones."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:len(values) - width + 1], before[width - 1:len(values)])


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> Runs:
    """Runs of windows with one anchor in up to 2 * SLICE_BYTES symbols (bytes or word hashes)."""
    n = len(data)
    size = np.diff(offsets)
    windows = np.maximum(size - length + 1, 0)
    total = int(windows.sum())
    if not total:
        return Runs(*[np.zeros(0, dtype=np.int64)] * 5)
    rolling = RollingHash(data)
    at = np.arange(n - anchor + 1)
    grams = rolling.of(at, at + anchor)
    least = _sliding_min((grams & ~_POSITION) | at.astype(np.uint64), length - anchor + 1)
    valid = np.arange(total) + np.repeat(offsets[:-1] - (np.cumsum(windows) - windows), windows)
    least = least[valid]
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    start, count = valid[first], np.diff(np.append(first, total))
    where = (least[first] & _POSITION).astype(np.int64)
    lead = sum((data[where + i].astype(np.uint64) & np.uint64(255)) << np.uint64(56 - 8 * i) for i in range(4))
    return Runs(np.searchsorted(offsets, start, side="right") - 1, start, count,
                (lead | (grams[where] >> np.uint64(32))).view(np.int64),
                rolling.of(start, start + count + length - 1).view(np.int64))


def _text_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """Runs of texts of any length, found block by block.

    A run that a block cuts short is left to the next one, which starts with it.
    """
    parts, begin = [Runs(*[np.zeros(0, dtype=np.int64)] * 5)], 0
    while begin < len(data):
        end = min(begin + BLOCK_BYTES, len(data))
        runs = find_runs(data[begin:end], np.clip(offsets - begin, 0, end - begin))
        after = end if end == len(data) else end - LENGTH + 1
        if end < len(data) and len(runs.start) and begin + runs.start[-1] + runs.count[-1] == after:
            after = begin + int(runs.start[-1])
            runs = Runs(*[values[:-1] for values in runs])
        parts.append(runs._replace(start=runs.start + begin))
        begin = after
    return Runs(*map(np.concatenate, zip(*parts)))


def _slice_runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Runs, np.ndarray, np.ndarray]]:
    """For each slice of texts: its bytes, runs, and their document and place.

    A place holds the first byte, a checksum that tells apart texts under one
    id, and the number of windows; places of one document sort by first byte.
    """
    ids = batch.column("doc_id").to_numpy()
    for piece in text_slices(batch.column("text")):
        sums = np.array([zlib.crc32(piece.data[a:b]) & 0x1FFFFFF
                         for a, b in zip(piece.offsets, piece.offsets[1:])], dtype=np.int64)
        runs = _text_runs(piece.data, piece.offsets)
        first = runs.start - piece.offsets[runs.row]
        yield piece.data, runs, ids[piece.first_row + runs.row], (first << 32) | (sums[runs.row] << 7) | runs.count


def sample_splitters(docs: DataFrame, ranges: int) -> np.ndarray:
    """Anchors that cut the suffixes into about equal ranges, from a sample of the documents."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, runs, _, _ in _slice_runs(batch):
                yield pa.RecordBatch.from_pydict({"anchor": pa.array(runs.anchor)})

    share = min(1.0, SAMPLED_DOCS * ranges / max(docs.count(), 1))
    cuts = [i / ranges for i in range(1, ranges)] or [0.5]
    found = (docs.sample(share, seed=1).mapInArrow(anchors, "anchor long")
             .agg(F.percentile_approx("anchor", cuts, 20 * ranges)).first()[0])
    return np.unique(np.array(found or [], dtype=np.int64))[:ranges - 1]


def _first_byte(place):
    return F.shiftright(place, 32)


def find_entries(docs: DataFrame, splitters: np.ndarray) -> DataFrame:
    """A row for every run: bucket, anchor, text, doc_id, place.

    Of equal runs in a slice only the earliest stays open.  The others are
    settled: neighbouring ones share a row with a text of 0, an arbitrary bucket
    that spreads them, and the number of windows in the anchor's lower half.
    """
    buckets = len(splitters) + 1

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, runs, ids, place in _slice_runs(batch):
                order = np.lexsort((place, ids, runs.text))
                text = runs.text[order]
                same = np.append(False, text[1:] == text[:-1])[:len(text)]
                group = np.flatnonzero(~same)[np.cumsum(~same) - 1] if len(same) else np.zeros(0, np.int64)
                done = np.zeros(len(text), dtype=bool)
                done[order] = same & ((ids[order] != ids[order][group]) | (place[order] != place[order][group]))

                settled = np.flatnonzero(done)
                start, end = runs.start[settled], runs.start[settled] + runs.count[settled]
                apart = np.append(True, (start[1:] != end[:-1]) | (np.diff(runs.row[settled]) > 0))[:len(settled)]
                first = np.flatnonzero(apart)
                windows = np.add.reduceat(end - start, first) if len(first) else first
                merged = settled[first]
                spread = mix(place[merged].view(np.uint64)) >> np.uint64(32)
                open_runs = ~done
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(np.append(np.searchsorted(splitters, runs.anchor[open_runs], side="right"),
                                                 (spread % np.uint64(buckets)).astype(np.int64)).astype(np.int32)),
                    "anchor": pa.array(np.append(runs.anchor[open_runs],
                                                 (spread.astype(np.int64) << 32) | windows)),
                    "text": pa.array(np.append(runs.text[open_runs], np.zeros(len(merged), dtype=np.int64))),
                    "doc_id": pa.array(np.append(ids[open_runs], ids[merged])),
                    "place": pa.array(np.append(place[open_runs], place[merged]))})

    return docs.mapInArrow(entries, "bucket int, anchor long, text long, doc_id long, place long")


def _run_texts(docs: DataFrame, wanted: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Texts of (at least) the wanted runs: bucket, anchor, doc_id, place, run.

    Wanted runs are marked in a bitmap of fixed size that goes to the documents.
    """
    bit = F.expr(f"shiftleft(1L, cast(shiftright(text, {BITMAP_WORDS}) & 63 as int))")
    marks = (wanted.select(F.col("text").bitwiseAND((1 << BITMAP_WORDS) - 1).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(1 << BITMAP_WORDS, dtype=np.int64)
    bitmap[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for data, runs, ids, place in _slice_runs(batch):
                found = bits[runs.text & ((1 << BITMAP_WORDS) - 1)] >> (runs.text >> BITMAP_WORDS & 63) & 1
                order = np.lexsort((place, ids, runs.text))
                order = order[found[order] == 1]
                text = runs.text[order]
                order = order[np.append(True, text[1:] != text[:-1])[:len(order)]]  # the earliest of equal ones
                raw = data.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(np.searchsorted(splitters, runs.anchor[order], side="right").astype(np.int32)),
                    "anchor": pa.array(runs.anchor[order]), "doc_id": pa.array(ids[order]),
                    "place": pa.array(place[order]),
                    "run": pa.array([raw[s:s + c + LENGTH - 1] for s, c in
                                     zip(runs.start[order].tolist(), runs.count[order].tolist())], pa.binary())})

    return docs.mapInArrow(texts, "bucket int, anchor long, doc_id long, place long, run binary")


def multikey_quicksort(data: np.ndarray, start: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings data[start:start+length], and which equal the one before.

    Strings are compared eight bytes at a time.  After each key only strings
    that are still equal go on to the next one.  Equal strings keep their order.
    """
    words = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        words[:len(data) - i] |= data[i:].astype(np.uint64) << np.uint64(56 - 8 * i)
    order = np.arange(len(start))
    group = np.zeros(len(start), dtype=np.int64)
    todo = np.arange(len(start))
    for depth in [*range(0, length - 8, 8), length - 8]:
        key = words[start[order[todo]] + depth]
        inner = np.lexsort((key, group[todo]))
        order[todo], key, own = order[todo][inner], key[inner], group[todo]
        split = np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]))[:len(todo)]
        group[todo] = todo[np.flatnonzero(split)[np.cumsum(split) - 1]] if len(todo) else own
        alone = np.append(split[1:], True)[:len(todo)] & split
        todo = todo[~alone]
    equal = np.zeros(len(start), dtype=bool)
    equal[1:] = group[1:] == group[:-1]
    return order, equal


def _compare_windows(runs: DataFrame) -> DataFrame:
    """Windows of the runs that also start earlier: doc_id, place (of one or more windows)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # Runs come sorted by anchor; a bucket ends where the anchor changes.
            if held and sum(b.num_rows for b in held) >= BUCKET_RUNS:
                anchor = batch.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchor, held[-1].column("anchor")[-1].as_py(), side="right"))
                held.append(batch.slice(0, cut))
                if cut == len(batch):
                    continue
                yield repeated(pa.Table.from_batches(held))
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield repeated(pa.Table.from_batches(held))

    def repeated(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("doc_id", "ascending"), ("place", "ascending")]).combine_chunks()
        ids, place = table["doc_id"].to_numpy(), table["place"].to_numpy()
        text = table["run"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(text.buffers()[1], dtype=np.int64, count=len(text) + 1, offset=8 * text.offset)
        data = np.frombuffer(text.buffers()[2], dtype=np.uint8)
        count = np.diff(offsets) - LENGTH + 1
        run = np.repeat(np.arange(len(count)), count)
        shift = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        order, equal = multikey_quicksort(data, offsets[:-1][run] + shift)
        first = np.flatnonzero(~equal)[np.cumsum(~equal) - 1]
        window = (place[run] & ~0x7F) + (shift << 32) + 1
        a, b = order, order[first]
        later = (ids[run[a]] != ids[run[b]]) | (window[a] >> 32 != window[b] >> 32)
        found = a[equal & later]
        return pa.RecordBatch.from_pydict({"doc_id": pa.array(ids[run[found]]), "place": pa.array(window[found])})

    return runs.mapInArrow(compare, "doc_id long, place long")


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            carry: tuple[str, ...] = ()) -> DataFrame:
    """Documents without the byte strings that also start earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs of
    removed bytes), ``kept_sha256`` of the bytes that stay, and ``kept``, their
    text (characters that were cut through are left out).  Columns named in
    ``carry`` come along in a struct ``carried``.
    A null text is an empty one.  Repeated rows start at the same places, so
    neither is earlier and they give equal results; null ids count as the
    smallest.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL_ID)).alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    whole_docs, docs = docs, docs.drop("carried")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = sample_splitters(docs, ranges)
    same_text = Window.partitionBy("bucket", "anchor", "text").orderBy("doc_id", _first_byte(F.col("place")))
    same_anchor = Window.partitionBy("bucket", "anchor")
    windows = F.when(F.col("text") == 0, F.col("anchor").bitwiseAND(0xFFFFFFFF)).otherwise(F.col("place").bitwiseAND(0x7F))
    compared = write_stage(
        find_entries(docs, splitters).repartitionById(ranges, "bucket")
        .withColumn("nth", F.rank().over(same_text))
        .withColumn("several", F.min("text").over(same_anchor) != F.max("text").over(same_anchor))
        .filter("text = 0 or nth > 1 or several")
        .select("text", "doc_id", "place", windows.alias("windows"),
                ((F.col("text") == 0) | (F.col("nth") > 1)).alias("whole")), "compared-runs")
    open_runs = compared.filter("not whole").select("text")
    parts = _compare_windows(_run_texts(docs, open_runs, splitters)
                             .repartitionById(ranges, "bucket").sortWithinPartitions("anchor"))
    places = (compared.filter("whole").select("doc_id", "place", "windows")
              .unionByName(parts.withColumn("windows", F.lit(1).cast("long"))))
    tag = F.shiftright("place", 7).bitwiseAND(0x1FFFFFF)
    span = F.shiftleft(_first_byte(F.col("place")), 32).bitwiseOR(F.col("windows"))
    spans = places.groupBy("doc_id", tag.alias("tag")).agg(F.collect_set(span).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, kept = [], [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                change = np.zeros(len(data) + 1, dtype=np.int64)
                if places.is_valid:
                    place = places.values.to_numpy()
                    np.add.at(change, place >> 32, 1)
                    np.add.at(change, (place >> 32) + (place & 0xFFFFFFFF) + LENGTH - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                counts.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(counts, pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                "kept": pa.array([k.decode(errors="ignore") for k in kept], pa.string()),
                "carried": batch.column("carried")})

    tagged = whole_docs.withColumn("tag", F.crc32(F.col("text").cast("binary")).bitwiseAND(0x1FFFFFF))
    return (tagged.join(spans, ["doc_id", "tag"], "left").select("doc_id", "text", "places", "carried")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                             f"kept string, carried {whole_docs.schema['carried'].dataType.simpleString()}")
            .withColumn("doc_id", F.when(F.col("doc_id") != _NULL_ID, F.col("doc_id"))))
