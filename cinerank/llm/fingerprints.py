"""Document fingerprints: a Merkle tree over sections, paragraphs and phrases.

Blank lines separate sections and line feeds separate paragraphs.  A paragraph
is hashed whole, a section over its paragraphs' hashes, and the root over the
sections' hashes: equal roots mean equal texts.  Where roots differ, comparing
hashes level by level leads to the paragraphs that were edited.  Below a
paragraph stand short phrases; the share of phrases that two trees have in
common tells how alike their texts are.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scripts that put no spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"

# Up to three words, where a word that ends in punctuation ends the phrase; in
# unspaced scripts up to six characters.  Longer words are cut.
WORD = rf"[^\s{UNSPACED}]{{1,48}}+"
PHRASE = rf"[{UNSPACED}]{{1,6}}+|(?:{WORD}(?<![.,;:!?|])\s++){{0,2}}{WORD}"

# Text length of an id range whose rows are sorted together, and the most ranges.
RANGE_CHARS = 4 << 20
MAX_RANGES = 10_000


def merkle_tree(text: Column) -> Column:
    """Tree of a text: ``root``, and ``sections`` with their hashes and paragraphs' hashes."""
    def section(part: Column) -> Column:
        paragraphs = F.transform(F.split(part, "\n"), lambda p: F.sha2(p.cast("binary"), 256))
        return F.struct(_parent(paragraphs).alias("hash"), paragraphs.alias("paragraphs"))

    sections = F.transform(F.split(text, "\n\n"), section)
    return F.struct(_parent(sections.getField("hash")).alias("root"), sections.alias("sections"))


def _parent(hashes: Column) -> Column:
    return F.sha2(F.concat_ws("", hashes).cast("binary"), 256)


def phrase_hashes(text: Column) -> Column:
    """Distinct hashes of a text's phrases, the leaves of its tree."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)),
                                        lambda phrase: F.xxhash64(phrase)))


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two lists of distinct hashes, 0 to 1: the mean share that is in the other.

    The mean keeps a text that repeats itself near to its edited copy, though
    the edit brings in more distinct phrases than the text had.
    """
    share = lambda of: 1 / (2 * F.greatest(F.size(of), F.lit(1)))
    return F.size(F.array_intersect(a, b)) * (share(a) + share(b))


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Numbers (section, paragraph), from 0, of ``before``'s paragraphs that ``after`` lacks.

    Sections with a hash that the other tree holds are passed over whole.
    """
    known = after.getField("sections")
    hashes = F.flatten(known.getField("paragraphs"))
    numbered = F.transform(before.getField("sections"), lambda s, i: F.when(
        ~F.array_contains(known.getField("hash"), s["hash"]),
        F.filter(F.transform(s["paragraphs"], lambda p, j: F.when(
            ~F.array_contains(hashes, p), F.struct(i.alias("section"), j.alias("paragraph")))),
            lambda place: place.isNotNull())))
    return F.flatten(F.filter(numbered, lambda places: places.isNotNull()))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next larger doc_id; after the last comes the first.

    ``docs`` has the columns ``doc_id`` and ``text``.  Rows are sorted within
    ranges of doc_id cut at quantiles, so texts are shuffled once and no task
    sees more than a range.  Each range also gets the first row of the range
    after it.  Equal ids are ordered by text; null ids come first.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")))
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    ranges = min(MAX_RANGES, max(1, math.ceil(chars / RANGE_CHARS)))
    cuts = docs.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5],
                                        max(10_000, 20 * ranges))).first()[0] or []
    cuts = sorted(set(cuts)) if ranges > 1 else []
    docs = docs.withColumn("range", _range_of(F.col("key"), cuts))

    first = sorted((r["range"], r["key"]) for r in
                   docs.groupBy("range").agg(F.min("key").alias("key")).collect())
    heads = spark.createDataFrame(
        [(key, first[i - 1][0]) for i, (_, key) in enumerate(first)], "key long, range int")
    copies = (docs.drop("range").join(F.broadcast(heads), "key")
              .select("doc_id", "text", "key", "range", F.lit(True).alias("copy")))
    rows = docs.select("doc_id", "text", "key", "range", F.lit(False).alias("copy")).unionByName(copies)
    order = Window.partitionBy("range").orderBy("copy", "key", "text")
    return (rows.withColumn("next_text", F.lead("text").over(order)).filter(~F.col("copy"))
            .select("doc_id", "text", "next_text"))


def _range_of(key: Column, cuts: list[int]) -> Column:
    """Number of cuts up to ``key``, found in two steps of about the root of their number."""
    if not cuts:
        return F.lit(0)
    step = math.isqrt(len(cuts)) + 1
    blocks = [cuts[i:i + step] for i in range(0, len(cuts), step)]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    block = F.greatest(F.size(F.filter(longs([b[0] for b in blocks]), lambda cut: cut <= key)), F.lit(1))
    inner = F.element_at(F.array(*[longs(b) for b in blocks]), block)
    return (block - 1) * step + F.size(F.filter(inner, lambda cut: cut <= key))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and a copy of it whose last quarter is edited.

    The edit replaces the last floor(n_chars / 4) characters by as many from
    the start of the next document (all of it, if shorter).  Returns one row
    per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, the roots
    ``fingerprint`` and ``edited_fingerprint``, the likeness ``near_edited``
    and ``near_next`` to the edited text and to the next document, and
    ``edited_paragraphs``, how many paragraphs the comparison finds changed.

    A null text is an empty one; texts without phrases are alike (1) only when
    their fingerprints are equal.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    n_chars = F.length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), n_chars - quarter),
                      F.col("next_text").substr(F.lit(1), quarter))
    trees = with_next_text(rows).select("doc_id", "text", "next_text", edited.alias("edited")).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        merkle_tree(F.col("text")).alias("tree"), merkle_tree(F.col("edited")).alias("edited_tree"),
        (F.col("text") == F.col("next_text")).alias("same_next"),
        phrase_hashes(F.col("text")).alias("phrases"),
        phrase_hashes(F.col("edited")).alias("edited_phrases"),
        phrase_hashes(F.col("next_text")).alias("next_phrases"))
    same = F.col("tree.root") == F.col("edited_tree.root")
    near = lambda equal, other: F.when(equal, 1.0).otherwise(likeness(F.col("phrases"), F.col(other)))
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", F.col("tree.root").alias("fingerprint"),
        F.col("edited_tree.root").alias("edited_fingerprint"),
        near(same, "edited_phrases").alias("near_edited"),
        near(F.col("same_next"), "next_phrases").alias("near_next"),
        F.size(edited_paragraphs(F.col("tree"), F.col("edited_tree"))).cast("long")
        .alias("edited_paragraphs"))
