"""Title records from JSON search results of many shapes.

Each item is parsed once, by plain Python over Arrow batches.  The record
inside it (``core``) is found by descending, while possible, into the first
object among ``ENVELOPE_KEYS``.  Each output takes the first usable candidate
of its path list from the core and the item.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ENVELOPE_KEYS = ["title", "node", "entity", "primaryTitle"]

TITLE_FIELDS = {"id": "string", "title": "string", "url": "string", "year": "int", "image": "string",
                "rating": "double", "ratingVotes": "bigint", "type": "string"}
_STRUCT = "struct<" + ", ".join(f"{name}: {kind}" for name, kind in TITLE_FIELDS.items()) + ">"
_ARROW = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}


def _paths(*paths: str) -> list[tuple[bool, list[str]]]:
    """``core.a.b`` as (taken from the core, keys to follow)."""
    return [(root == "core", keys) for root, *keys in (path.split(".") for path in paths)]


# Candidates per output, in the order they are tried.
ID_PATHS = _paths("core.id", "item.id", "core.titleId", "item.imdb_id", "core.tconst")
TITLE_PATHS = _paths("core.title", "item.title", "item.titleText.text", "core.titleText.text", "item.name",
                     "item.nameText.text", "item.originalTitleText.text", "core.originalTitleText.text",
                     "item.primaryTitle", "core.primaryTitle")
IMAGE_PATHS = _paths("core.image", "item.image", "item.primaryImage.url", "core.primaryImage.url",
                     "item.imageUrl", "core.imageUrl")
URL_PATHS = _paths("core.url", "item.url")
YEAR_PATHS = _paths("core.year", "item.year", "core.releaseYear", "item.releaseYear", "core.titleReleaseInfo",
                    "core.startYear", "item.startYear", "core.releaseDate.year", "item.releaseDate.year",
                    "core.titleReleaseInfo.releaseYear", "item.titleReleaseInfo.releaseYear")
RATING_PATHS = _paths("core.rating", "core.imDbRating", "core.averageRating", "core.ratingValue",
                      "core.ratingsSummary.aggregateRating", "core.titleRating.rating")
VOTES_PATHS = _paths("core.ratingVotes", "core.ratingcount", "core.ratings", "core.ratingsSummary.voteCount",
                     "core.titleRating.voteCount", "core.primaryRatingsSummary.voteCount")
TYPE_PATHS = _paths("core.type", "item.type", "core.titleType", "item.titleType", "core.titleCategory")

_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _values(core, item, paths) -> Iterator:
    """What the paths lead to, without nulls."""
    for in_core, keys in paths:
        value = core if in_core else item
        for key in keys:
            value = value.get(key) if isinstance(value, dict) else None
        if value is not None:
            yield value


def _first(values, read):
    """The first value that ``read`` can use."""
    return next((found for found in map(read, values) if found is not None), None)


def _string(value) -> str | None:
    # Half of a surrogate pair, which JSON can escape, has no UTF-8 form.
    return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None


def _filled(value) -> str | None:
    return _string(value) or None


def _number(value) -> float | None:
    """A finite number, also from decimal text with thousands commas; empty text is 0."""
    if isinstance(value, str):
        value = value.strip()
        if value and not _DECIMAL.fullmatch(value):
            return None
        value = float(value or 0)
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    try:
        return float(value) if math.isfinite(value) else None
    except OverflowError:
        return None


def _member(value, keys):
    """The first non-null member of an object; other values as they are."""
    return next((value[k] for k in keys if value.get(k) is not None), None) if isinstance(value, dict) else value


def _rating(value) -> float | None:
    return _number(_member(value, ("aggregateRating", "rating", "score", "value")))


def _votes(value) -> int | None:
    value = _member(value, ("voteCount", "votes"))
    votes = _number(value.replace(",", "") if isinstance(value, str) else value)
    return math.floor(votes) if votes is not None and abs(votes) < 2**63 else None


def _year(value) -> int | None:
    while isinstance(value, dict):
        value = value.get("year")
    if isinstance(value, str):
        digits = re.search("[0-9]{4}", value)
        return int(digits[0]) if digits else None
    year = _number(value)
    return int(year) if year is not None and abs(year) < 2**31 else None


def _type(value) -> str | None:
    return _string(_member(value, ("text", "value", "id", "name", "category")))


def title_record(item) -> tuple:
    """The title record of one parsed item, in the order of ``TITLE_FIELDS``."""
    core, inner = None, item
    while isinstance(inner, dict):
        core = inner
        inner = next((core[k] for k in ENVELOPE_KEYS if isinstance(core.get(k), dict)), None)

    def first(paths, read):
        return _first(_values(core, item, paths), read)

    def id_in_url(url):
        found = re.search("tt[0-9]+", url) if isinstance(url, str) else None
        return found and found[0]

    votes = first(VOTES_PATHS, _votes)
    if votes is None and core and isinstance(core.get("rating"), dict):
        votes = _votes(core["rating"])
    return (first(ID_PATHS, _filled) or first(URL_PATHS, id_in_url) or "", first(TITLE_PATHS, _filled) or "Untitled",
            first(URL_PATHS, _string), first(YEAR_PATHS, _year), first(IMAGE_PATHS, _filled),
            first(RATING_PATHS, _rating), votes, first(TYPE_PATHS, _type))


def _to_arrow(records: list[tuple]) -> pa.StructArray:
    columns = list(zip(*records)) or [()] * len(TITLE_FIELDS)
    return pa.StructArray.from_arrays([pa.array(column, _ARROW[kind]) for column, kind in
                                       zip(columns, TITLE_FIELDS.values())], names=list(TITLE_FIELDS))


def _parse(text: str | None):
    """The JSON value that the text starts with, or None."""
    try:
        return json.JSONDecoder().raw_decode(text.lstrip())[0] if text else None
    except (ValueError, RecursionError):
        return None


def item_title(item: Column) -> Column:
    """The title record of an item given as JSON text."""
    @F.arrow_udf(_STRUCT)
    def read(texts: pa.Array) -> pa.Array:
        return _to_arrow([title_record(_parse(text)) for text in texts.to_pylist()])

    return read(item)


def list_titles(text: Column) -> Column:
    """The title records of all items of the array that the text starts with."""
    @F.arrow_udf(f"array<{_STRUCT}>")
    def read(texts: pa.Array) -> pa.Array:
        records, ends = [], [0]
        for text in texts:
            items = _parse(text.as_py())
            records += map(title_record, items if isinstance(items, list) else [])
            ends.append(len(records))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _to_arrow(records))

    return read(text)
