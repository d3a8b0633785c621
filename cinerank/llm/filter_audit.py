"""How document filters interact: what each one removes in every order.

Filters leave sorted posting lists: the ids of the documents that fail them,
kept for each filter and part of the corpus.  The lists are cut at the same ids
into ranges, and every range is worked off by itself: galloping merges give the
differences and unions of its lists, and their sizes add up over the ranges.
The size of the union for every set of filters is all that the report needs:

* A filter removes, after others, what it adds to their union.
* What it fails alone is what the union of all filters loses without it.

The same unions over the lists of good and of toxic documents tell what the
removal costs and what it catches.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.arrays import find_words, row_ranges, text_slices
from cinerank.session import checkpoint_dir, ship_package

# Ids handled at a time: the lists of one range.
RANGE_IDS = 50_000

# Lists besides those of filters: all documents of a part, and ids that lead, are good or are toxic anywhere.
ALL, FIRST, GOOD, TOXIC = "all", "first", "good", "toxic"

COPIES = "E"
_MARKS = np.zeros(256, dtype=bool)
_MARKS[[ord(c) for c in "#$%&*|"]] = True


def gallop(ids: list[int], least: int, at: int) -> int:
    """First place from ``at`` on that holds ``least`` or more, found in doubling steps."""
    step = 1
    while at + step <= len(ids) and ids[at + step - 1] < least:
        at += step
        step *= 2
    return bisect_left(ids, least, at, min(at + step, len(ids)))


def intersection(a: list[int], b: list[int]) -> list[int]:
    """Ids in both lists."""
    found, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            found.append(a[i])
            i, j = i + 1, j + 1
        elif a[i] < b[j]:
            i = gallop(a, b[j], i)
        else:
            j = gallop(b, a[i], j)
    return found


def difference(a: list[int], b: list[int]) -> list[int]:
    """Ids of the first list that the second one lacks."""
    found, i, j = [], 0, 0
    while i < len(a):
        j = gallop(b, a[i], j)
        end = gallop(a, b[j], i) if j < len(b) else len(a)
        found += a[i:end]
        i = end + (end < len(a) and j < len(b) and a[end] == b[j])
    return found


def combination_sizes(lists: list[list[int]]) -> list[int]:
    """How many ids are in exactly the lists of each set, a set being a sum of 1 << list.

    A k-way merge: where one list is alone, it gallops to the next id of the others.
    """
    sizes, at = [0] * (1 << len(lists)), [0] * len(lists)
    open_lists = [k for k, ids in enumerate(lists) if ids]
    while open_lists:
        heads = sorted((lists[k][at[k]], k) for k in open_lists)
        least = heads[0][0]
        held = [k for head, k in heads if head == least]
        if len(held) == 1:
            k = held[0]
            end = gallop(lists[k], heads[1][0], at[k]) if len(heads) > 1 else len(lists[k])
            sizes[1 << k] += end - at[k]
            at[k] = end
        else:
            sizes[sum(1 << k for k in held)] += 1
            for k in held:
                at[k] += 1
        open_lists = [k for k in open_lists if at[k] < len(lists[k])]
    return sizes


def union_sizes(lists: list[list[int]]) -> list[int]:
    """Size of the union for every set of lists."""
    exact = combination_sizes(lists)
    return [sum(n for held, n in enumerate(exact) if held & chosen) for chosen in range(len(exact))]


def failed_rules(docs: DataFrame) -> DataFrame:
    """A row per document: part, doc_id, digest of the text, and the rules that it fails.

    A: under 100 words.  B: distinct words are under 80 % of all.  C: capital
    letters A-Z are over 10 % of the characters.  D: holds one of ``#$%&*|``.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                rows, data = len(piece.offsets) - 1, piece.data
                words = find_words(piece)
                first, last = row_ranges(words.row, rows)
                order = np.lexsort((words.key, words.row))
                key, row = words.key[order], words.row[order]
                fresh = np.append(True, (key[1:] != key[:-1]) | (row[1:] != row[:-1]))[:len(key)]
                n_words, distinct = last - first, np.bincount(row[fresh], minlength=rows)

                def count(chosen: np.ndarray) -> np.ndarray:
                    return np.diff(np.append(0, np.cumsum(chosen))[piece.offsets])

                failed = {"A": n_words < 100, "B": 100 * distinct < 80 * n_words,
                          "C": 100 * count((data >= 65) & (data <= 90)) > 10 * count(data & 0xC0 != 0x80),
                          "D": count(_MARKS[data]) > 0}
                names = np.full(rows, "", dtype=object)
                for name, fails in failed.items():
                    names[fails] += name
                whole = data.tobytes()
                digests = [hashlib.blake2b(whole[a:b], digest_size=16).digest()
                           for a, b in zip(piece.offsets.tolist(), piece.offsets[1:].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "part": batch.column("part").slice(piece.first_row, rows),
                    "doc_id": batch.column("doc_id").slice(piece.first_row, rows),
                    "digest": pa.array(digests, pa.binary()), "failed": pa.array(names, pa.string())})

    return docs.mapInArrow(judge, "part string, doc_id long, digest binary, failed string")


def posting_entries(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    part_col: str = "lang") -> DataFrame:
    """Entries (part, list, doc_id) of the posting lists of five quality filters.

    Rules A to D look at one text (see ``failed_rules``).  For the filter on
    copies there is the list of documents that are the first with their text:
    whoever is not in it fails.  That list and those of good and toxic
    documents hold for all parts and have none.
    """
    ship_package(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    judged = failed_rules(docs.select(
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).cast("string").alias("text")).filter("doc_id is not null")).checkpoint()
    of_all = lambda rows, name: rows.select(F.lit(None).cast("string").alias("part"), F.lit(name).alias("list"), "doc_id")
    lists = F.explode(F.split(F.concat_ws(",", F.lit(ALL), F.when(
        F.col("failed") != "", F.regexp_replace("failed", "(?<=.)(?=.)", ","))), ","))
    labelled = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality", "toxic")
    return (judged.select("part", lists.alias("list"), "doc_id")
            .unionByName(of_all(judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), FIRST))
            .unionByName(of_all(labelled.filter("doc_id is not null and quality = 1"), GOOD))
            .unionByName(of_all(labelled.filter("doc_id is not null and toxic = 1"), TOXIC)))


def merge_ranges(entries: DataFrame, filters: str) -> DataFrame:
    """Union sizes of the filters' lists: part, chosen (a sum of 1 << filter), docs, good, toxic.

    A row for every set of filters, part and range of ids; sizes add up over
    the ranges.  The empty set has the size of the part.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists: dict[tuple[str | None, str], list[int]] = {}
        size, last = 0, None
        for batch in batches:
            for part, name, doc_id in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= RANGE_IDS and doc_id != last:
                    yield sizes(lists)
                    lists, size = {}, 0
                ids = lists.setdefault((part, name), [])
                if not ids or ids[-1] != doc_id:
                    ids.append(doc_id)
                    size += 1
                last = doc_id
        yield sizes(lists)

    def sizes(lists: dict[tuple[str | None, str], list[int]]) -> pa.RecordBatch:
        rows = []
        for part, name in lists:
            if name != ALL:
                continue
            every = lists[part, ALL]
            failing = [difference(every, lists.get((None, FIRST), [])) if f == COPIES else lists.get((part, f), [])
                       for f in filters]
            unions = [[len(every), *union_sizes(failing)[1:]]]
            for label in (GOOD, TOXIC):
                marked = intersection(lists.get((None, label), []), every)
                unions.append([len(marked), *union_sizes([intersection(marked, ids) for ids in failing])[1:]])
            rows += [(part, chosen, *counts) for chosen, counts in enumerate(zip(*unions))]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string())] + [pa.array(c, pa.int64()) for c in columns[1:]],
            names=["part", "chosen", "docs", "good", "toxic"])

    # Ranges of ids: equal ids meet, and lists come out of a partition in order.
    return (entries.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(merge, "part string, chosen long, docs long, good long, toxic long"))


def order_effects(unions: dict[int, tuple[int, int, int]], filters: str) -> Iterator[tuple]:
    """Effect of every filter at every place in every order: the report's rows without the part.

    ``unions`` has the documents, good ones and toxic ones that fail any filter
    of a set; for the empty set, those of the whole part.
    """
    everything = (1 << len(filters)) - 1
    size = lambda chosen: unions[chosen] if chosen else (0, 0, 0)
    orders = list(permutations(range(len(filters))))
    added = {}
    for order in orders:
        before = 0
        for f in order:
            added[before, f] = tuple(x - y for x, y in zip(size(before | 1 << f), size(before)))
            before |= 1 << f
    over_all = [0] * len(filters)
    for order in orders:
        before = 0
        for f in order:
            over_all[f] += added[before, f][0]
            before |= 1 << f
    for order in orders:
        before, name = 0, "".join(filters[f] for f in order)
        for step, f in enumerate(order, 1):
            removed, good, toxic = added[before, f]
            before |= 1 << f
            yield (name, step, unions[0][0] - size(before)[0], removed, size(1 << f)[0] - removed,
                   size(everything)[0] - size(everything ^ 1 << f)[0], good, toxic, over_all[f])


def report_orders(unions: DataFrame, filters: str) -> DataFrame:
    """The effects of each part's filters, from union sizes that add up over ranges."""
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
             "shapley"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                known = {u["chosen"]: (u["docs"], u["good"], u["toxic"]) for u in sizes}
                columns = zip(*((part, *effect) for effect in order_effects(known, filters)))
                kinds = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * 7
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    total = unions.groupBy("part", "chosen").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])
    return (total.groupBy("part").agg(F.collect_list(F.struct("chosen", "docs", "good", "toxic")).alias("sizes"))
            .mapInArrow(report, "part string, filter_order string, step int, "
                        + ", ".join(f"{name} long" for name in names[3:])))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What five quality filters remove from each part of the corpus, in all 120 orders.

    A row per ``part`` (language), ``filter_order`` and ``step``.  It counts
    documents of the part: ``kept`` after the step, ``removed`` by it,
    ``redundant`` ones that fail its filter but were gone before,
    ``unique_fails`` that fail no other filter, ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, the filter's removals
    summed over all orders.

    A null text is empty, a null part is an empty name.  Rows that repeat an id
    within a part are one document, which fails what any of them fails, but is
    no copy if any is the first with its text.  Rows without an id cannot be
    listed and are left out.  Other columns are ignored.
    """
    return report_orders(merge_ranges(posting_entries(docs, labels), filters), filters)
