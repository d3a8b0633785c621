"""Periodic runs: stretches of text that repeat themselves word by word.

A run is a stretch of consecutive words with smallest period p (words p apart
are equal) that no neighbouring word extends.  Runs are found with a dictionary
of basic factors: for every power of two m, each place gets a name for the m
words that start there, and equal words get equal names.

Take the level with m / 2 < p <= m.  Within a run of at least four periods, the
next place with the same name is exactly p words on, since a nearer one would
make the period smaller.  So successors at distance p form arithmetic
progressions, and neighbouring places with equal distances form one stretch:
the run itself, which ends where the distance changes.  Every run has one such
level, so none is found twice.

A factor can only recur where its first half does.  Places without a recurrence
near enough leave the dictionary, and on ordinary text little is left after
the second level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.arrays import RollingHash, TextSlice, Words, find_words, row_ranges, text_slices
from cinerank.session import ship_package

# A run counts with so many periods, and so many words, at least.
MIN_PERIODS = 4
MIN_WORDS = 6


class Runs(NamedTuple):
    """Runs by row and start: row, first word within the row, number of words, period."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _by_name(names: np.ndarray) -> np.ndarray:
    """Order that brings equal names together and keeps their places ascending."""
    bits = np.uint64(max(len(names) - 1, 1).bit_length())
    packed = (names >> bits << bits) | np.arange(len(names), dtype=np.uint64)
    packed.sort()
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ordered = names[order]
    mixed = (ordered[1:] != ordered[:-1]) & (packed[1:] >> bits == packed[:-1] >> bits)
    return np.argsort(names, kind="stable") if mixed.any() else order


def find_runs(words: Words, rows: int) -> Runs:
    """All periodic runs in the words of a slice of ``rows`` texts."""
    first, last = row_ranges(words.row, rows)
    end, longest = last[words.row], (last - first)[words.row] // MIN_PERIODS
    rolling = RollingHash(words.key)
    place = np.flatnonzero(longest > 0)
    found = [np.zeros((3, 0), dtype=np.int64)]
    size = 1
    while len(place):
        order = _by_name(names := rolling.of(place, place + size))
        names, ordered = names[order], place[order]
        ahead = np.full(len(place), np.iinfo(np.int64).max)
        same = (names[1:] == names[:-1]) & (words.row[ordered[1:]] == words.row[ordered[:-1]])
        ahead[order[:-1][same]] = (ordered[1:] - ordered[:-1])[same]

        periodic = np.flatnonzero((ahead <= size) & (2 * ahead > size))
        at, period = place[periodic], ahead[periodic]
        begins = np.append(True, (at[1:] != at[:-1] + 1) | (period[1:] != period[:-1]))[:len(at)]
        begin = np.flatnonzero(begins)
        count = np.diff(np.append(begin, len(at)))
        length = count - 1 + size + period[begin]
        whole = (length >= MIN_WORDS) & (length >= MIN_PERIODS * period[begin])
        found.append(np.stack([at[begin], length, period[begin]])[:, whole])

        near = np.zeros(len(place), dtype=bool)
        close = ahead <= longest[place]
        near[close] = True
        near[np.searchsorted(place, place[close] + ahead[close])] = True
        size *= 2
        place = place[near & (place + size <= end[place])]
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    row = words.row[start]
    return Runs(row, start - first[row], length, period)


def collapse(piece: TextSlice, words: Words, runs: Runs) -> pa.Array:
    """The texts of a slice with one period left of every run, words joined by one space."""
    rows = len(piece.offsets) - 1
    first, _ = row_ranges(words.row, rows)
    begin = first[runs.row] + runs.start
    change = np.zeros(len(words.row) + 1, dtype=np.int64)
    np.add.at(change, begin + runs.period, 1)
    np.add.at(change, begin + runs.length, -1)
    stays = np.cumsum(change[:-1]) == 0
    row, start, end = words.row[stays], words.start[stays], words.end[stays]
    # A separator stands before every word but the first of a text: it becomes the space.
    start = start - np.append(False, row[1:] == row[:-1])[:len(row)]
    data = np.append(piece.data, np.uint8(32))
    data[start[data[start] < 33]] = 32
    edges = np.zeros(len(data), dtype=np.int8)
    edges[start] = 1
    edges[end] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    offsets = np.append(0, np.cumsum(kept))[piece.offsets]
    return pa.Array.from_buffers(pa.large_string(), rows, [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[:-1][kept])])


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Periodic runs of every text, and the text without the repeats.

    Returns ``doc_id``, ``n_words``, ``runs`` (an array of ``start``, ``length``
    and ``period`` in words, by start and then period) and ``collapsed``: the
    words that no run holds after its first period, joined by one space.
    One row per input row, repeated ones included.  A null or empty text has no
    words and no runs.  Other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                rows = len(piece.offsets) - 1
                words = find_words(piece)
                runs = find_runs(words, rows)
                first, last = row_ranges(words.row, rows)
                spans = pa.StructArray.from_arrays(
                    [pa.array(runs.start), pa.array(runs.length), pa.array(runs.period)], ["start", "length", "period"])
                ends = np.searchsorted(runs.row, np.arange(rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(piece.first_row, rows), "n_words": pa.array(last - first),
                    "runs": pa.ListArray.from_arrays(pa.array(ends), spans),
                    "collapsed": collapse(piece, words, runs).cast(pa.string())})

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(find, "doc_id long, n_words long, "
                                 "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One short row per text: its number of runs, the most repetitive one, and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousand times
    length by period, rounded down) describe the run with the most periods;
    the earliest, then the shortest period, wins a tie.  They are null where
    there is no run.  ``runs_sha256`` covers a line ``start,length,period`` for
    every run, ``collapsed_sha256`` the text without repeats.
    """
    # Quotients of whole numbers below 2**26 are equal as doubles only if they are equal.
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"),
        F.lit("\n")))
    return found.withColumn("top", F.array_max(ranked)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
