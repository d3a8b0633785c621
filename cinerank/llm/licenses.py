"""License scan with a positional index of rare license words.

Templates are short license statements.  Inverse document frequencies of the
words they use are counted over the whole corpus; the rarest words of each
template become its index entries.  In a document, every occurrence of such a
word proposes a place where the template could start (its own position less
the word's position in the template).  A place counts when enough of the
template's words stand at their relative positions and the words of its
mandatory key phrase all do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.arrays import LOWER_ASCII, TextSlice, find_words, text_slices, word_key
from cinerank.session import ship_package


class Template(NamedTuple):
    """A license statement, the phrase that must stand in it, and its label."""

    label: str
    text: str
    key_phrase: str


# Phrases that are reported place by place; they must match word for word.
PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)

# Usual license statements; a few of their words may differ.
STATEMENTS = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy "
             "of this software and associated documentation files", "hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without "
             "modification are permitted", "source and binary forms"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3",
             "general public license version 3"),
    Template("gpl-3.0", "free software foundation either version 3 of the license or at your "
             "option any later version", "version 3 of the license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("creative-commons", "licensed under a creative commons attribution",
             "creative commons attribution"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0",
             "mozilla public license"),
    Template("apache-2.0", "you may not use this file except in compliance with the license",
             "except in compliance with the license"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2",
             "general public license version 2"),
    Template("gpl-2.0", "free software foundation either version 2 of the license or at your "
             "option any later version", "version 2 of the license"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("agpl-3.0", "under the terms of the gnu affero general public license", "affero general public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose "
             "with or without fee is hereby granted", "for any purpose with or without fee"),
    Template("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    Template("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
    Template("cc0", "to the extent possible under law the author has waived all copyright and related rights",
             "waived all copyright"),
)

# Share of a statement's words that must stand at their places.
MIN_SCORE = 0.75

# Index entries of a template: the rarest words of its key phrase, which has to stand whole.
RARE_WORDS = 2

# Word characters are digits, a-z and every byte of a non-ASCII character.
SEPARATOR = np.ones(256, dtype=bool)
SEPARATOR[48:58] = SEPARATOR[97:123] = SEPARATOR[128:] = False

RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def vocabulary(templates: tuple[Template, ...]) -> list[str]:
    """Distinct words of the templates, sorted."""
    return sorted({w for t in templates for w in t.text.split()})


class _Vocabulary:
    """Numbers the words of a slice: a template word's number, else -1."""

    def __init__(self, words: list[str]):
        keys = np.array([word_key(w) for w in words], dtype=np.uint64)
        self._order = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._order]

    def ids(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of every word of the lower-cased slice."""
        words = find_words(piece._replace(data=LOWER_ASCII[piece.data]), SEPARATOR)
        at = np.minimum(np.searchsorted(self._keys, words.key), len(self._keys) - 1)
        return words.row, np.where(self._keys[at] == words.key, self._order[at], -1)


def document_frequencies(texts: DataFrame, words: list[str]) -> dict[str, int]:
    """Number of documents that hold each of ``words``, over the whole column ``text``.

    Each task reports one row per word at most, so the result is as small as
    the word list.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Vocabulary(words), np.zeros(len(words), dtype=np.int64)
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                row, ids = known.ids(piece)
                pairs = np.unique(row[ids >= 0].astype(np.int64) * len(words) + ids[ids >= 0])
                total += np.bincount(pairs % len(words), minlength=len(words))
        yield pa.RecordBatch.from_pydict({"word": pa.array(np.arange(len(words), dtype=np.int32)),
                                          "documents": pa.array(total)})

    ship_package(texts.sparkSession)
    counts = (texts.select("text").mapInArrow(count, "word int, documents long")
              .groupBy("word").agg(F.sum("documents").alias("documents")).collect())
    found = {words[r["word"]]: r["documents"] for r in counts}
    return {w: found.get(w, 0) for w in words}


class _Pattern(NamedTuple):
    label: str
    words: np.ndarray      # word numbers by position
    key: np.ndarray        # positions of the key phrase
    rare: np.ndarray       # positions of the key phrase's rarest words
    least: float           # share of the words that must match


def _patterns(templates: tuple[Template, ...], words: list[str],
              documents: dict[str, int], least: float) -> list[_Pattern]:
    number = {w: i for i, w in enumerate(words)}
    patterns = []
    for template in templates:
        text, key = template.text.split(), template.key_phrase.split()
        at = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
        rare = sorted(range(at, at + len(key)), key=lambda i: (documents[text[i]], i))[:RARE_WORDS]
        patterns.append(_Pattern(template.label, np.array([number[w] for w in text]),
                                 np.arange(at, at + len(key)), np.array(rare), least))
    return patterns


def _places(pattern: _Pattern, row: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, first words and scores of the places where a pattern stands."""
    postings = [np.flatnonzero(ids == pattern.words[p]) - p for p in pattern.rare]
    origin = reduce(lambda a, b: np.intersect1d(a, b, assume_unique=True), postings)
    owner = row[origin + pattern.rare[0]]
    at = origin[:, None] + np.arange(len(pattern.words))
    inside = (at >= 0) & (at < len(ids))
    at = np.where(inside, at, 0)
    same = inside & (row[at] == owner[:, None]) & (ids[at] == pattern.words)
    score = same.mean(axis=1)
    good = (score >= pattern.least) & same[:, pattern.key].all(axis=1)
    return owner[good], origin[good], score[good]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: tuple[Template, ...] = PHRASES,
                  statements: tuple[Template, ...] = STATEMENTS,
                  min_score: float = MIN_SCORE) -> DataFrame:
    """License phrases and statements in every document.

    Returns one row per input row: ``n_words``; ``n_base`` places of the
    ``phrases``; ``first_word`` and ``last_word``, the smallest and largest
    word number where one starts (null without any); ``base_labels`` of the
    phrases and ``labels`` of all templates found (distinct, sorted, joined
    by commas); and ``score``, the best share of matched words (0 without a
    match).  A null text is an empty one.  Repeated rows give repeated
    results.  Other columns are ignored.
    """
    templates = tuple(phrases) + tuple(statements)
    words = vocabulary(templates)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    documents = document_frequencies(rows, words)
    base = _patterns(tuple(phrases), words, documents, 1.0)
    more = _patterns(tuple(statements), words, documents, min_score)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Vocabulary(words)
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                n = len(piece.offsets) - 1
                row, ids = known.ids(piece)
                n_words = np.bincount(row, minlength=n)
                begin = np.cumsum(n_words) - n_words
                n_base, score = np.zeros(n, dtype=np.int64), np.zeros(n)
                first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
                labels: list[tuple[set, set]] = [(set(), set()) for _ in range(n)]
                for pattern in base + more:
                    owner, origin, found = _places(pattern, row, ids)
                    np.maximum.at(score, owner, found)
                    exact = any(pattern is phrase for phrase in base)
                    if exact:
                        np.add.at(n_base, owner, 1)
                        np.minimum.at(first, owner, origin - begin[owner])
                        np.maximum.at(last, owner, origin - begin[owner])
                    for i in np.unique(owner):
                        labels[i][1].add(pattern.label)
                        if exact:
                            labels[i][0].add(pattern.label)
                none = n_base == 0
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(piece.first_row, n),
                    "n_words": pa.array(n_words.astype(np.int64)), "n_base": pa.array(n_base),
                    "first_word": pa.array(first, mask=none), "last_word": pa.array(last, mask=none),
                    "base_labels": pa.array([",".join(sorted(a)) for a, _ in labels], pa.string()),
                    "labels": pa.array([",".join(sorted(b)) for _, b in labels], pa.string()),
                    "score": pa.array(score)})

    return rows.mapInArrow(scan, RESULT)
