"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

An interpolated modified Kneser-Ney model of byte n-grams within words is
trained on trusted documents.  Tasks count n-grams of their own texts; counts,
context totals and lower-order probabilities meet in joins sharded by n-gram,
so the model is built without any task seeing all of it.  Documents whose
perplexity lies above a quantile of the trusted documents of their language are
rejected; for this quantile, each half of them is read with a model of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cinerank.llm.arrays import SPACES, TextSlice, find_words, text_slices
from cinerank.session import checkpoint_dir, ship_package

# Longest n-gram, in bytes.  A word is read with a space before and after it.
ORDER = 5

# A word equal to the one before it is read as this byte, so that the model
# learns how rarely good text repeats a word.
REPEAT = 1

# A document passes with a perplexity up to this quantile of the trusted ones of
# its language, widened by the margin.
QUANTILE = 0.95
MARGIN = 1.5

# Shorter texts are judged as if typical text brought them to this many bytes.
TYPICAL_BYTES = 120

# Ids of trusted documents that are broadcast at most; with more, documents meet their labels in a shuffle.
BROADCAST_IDS = 2_000_000

# N-grams that one broadcast holds at most (16 bytes each).
PART_GRAMS = 4_000_000

# N-grams in a partition while the model is built: it is far smaller than the
# text, so it gets partitions by its own size.
PARTITION_GRAMS = 500_000

_TAG = 8 * ORDER   # the n-gram's length is written above its bytes


def _word_bytes(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a slice as ' word word ... ', their spaces, and each word's row and number."""
    words = find_words(piece, SPACES)
    repeat = np.zeros(len(words.key), dtype=bool)
    repeat[1:] = (words.key[1:] == words.key[:-1]) & (words.row[1:] == words.row[:-1])
    _, first, number = np.unique(np.where(repeat, np.uint64(REPEAT), words.key),
                                 return_index=True, return_inverse=True)
    repeat = repeat[first]
    length = np.where(repeat, 1, words.end[first] - words.start[first])
    space = np.cumsum(length + 1) - (length + 1)
    text = np.full(int(length.sum()) + len(length) + 1, 32, dtype=np.int64)
    at = np.arange(int(length.sum())) + np.repeat(np.arange(len(length)) + 1, length)
    text[at] = piece.data[at - np.repeat(space + 1 - words.start[first], length)]
    text[space[repeat] + 1] = REPEAT
    return text, space, words.row, number


def _grams(text: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte but the first: its n-gram, its longest length, and its word."""
    end = np.arange(1, len(text))
    word = np.repeat(np.arange(len(space)), np.diff(np.append(space, len(text) - 1)))
    longest = np.minimum(end - space[word] + 1, ORDER)
    gram = text[1:].copy()
    for back in range(1, ORDER):
        gram |= np.where(longest > back, text[np.maximum(end - back, 0)] << (8 * back), 0)
    return gram, longest, word


def count_grams(trusted: DataFrame) -> DataFrame:
    """Longest n-grams of the column ``text`` with their counts: n, gram, count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                text, space, _, number = _word_bytes(piece)
                if len(space) == 0:
                    continue
                gram, longest, word = _grams(text, space)
                more = np.concatenate([keys, gram | (longest << _TAG)])
                weight = np.concatenate([counts, np.bincount(number)[word]])
                keys, back = np.unique(more, return_inverse=True)
                counts = np.bincount(back, weights=weight).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"n": pa.array((keys >> _TAG).astype(np.int32)),
                                          "gram": pa.array(keys & ((1 << _TAG) - 1)),
                                          "count": pa.array(counts)})

    return (trusted.select("text").mapInArrow(count, "n int, gram long, count long")
            .groupBy("n", "gram").agg(F.sum("count").alias("count")))


def _discounts(levels: DataFrame) -> dict[int, list[float]]:
    """Modified Kneser-Ney discounts of counts 1, 2 and 3 or more, by n-gram length."""
    rows = levels.filter("count <= 4").groupBy("n", "count").agg(F.count("*").alias("grams")).collect()
    found = {(r["n"], r["count"]): r["grams"] for r in rows}
    discounts = {}
    for n in range(1, ORDER + 1):
        c = [found.get((n, i), 0) for i in range(1, 5)]
        y = c[0] / (c[0] + 2 * c[1]) if c[0] and c[1] else 0.5
        discounts[n] = [min(max(i + 1 - (i + 2) * y * c[i + 1] / c[i], 0.1), i + 0.9) if c[i] else 0.5 * (i + 1)
                        for i in range(3)]
    return discounts


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Model from the counts of ``count_grams``: n, gram, log_p, log_backoff.

    ``log_p`` is the interpolated probability of the last byte after the ones
    before it (null for an n-gram that is only a context); ``log_backoff`` is
    the weight left to shorter contexts after this n-gram (null if none follows).
    """
    checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    partitions = 1 + counts.count() // PARTITION_GRAMS
    counts = counts.coalesce(partitions)
    # Below the longest, an n-gram counts as often as different bytes stand before
    # it; one at the start of a word, where none can, keeps its own count.
    level = counts.filter(F.col("n") == ORDER)
    levels = level
    for n in range(ORDER - 1, 0, -1):
        shorter = (level.select(F.lit(n).alias("n"), F.col("gram").bitwiseAND((1 << 8 * n) - 1).alias("gram"))
                   .groupBy("n", "gram").agg(F.count("*").alias("count")).coalesce(partitions))
        level = shorter.unionByName(counts.filter(F.col("n") == n))
        levels = levels.unionByName(level)
    levels = levels.coalesce(partitions).checkpoint()
    discounts = _discounts(levels)

    model = None
    for n in range(1, ORDER + 1):
        d1, d2, d3 = discounts[n]
        level = levels.filter(F.col("n") == n).withColumn("context", F.shiftright("gram", 8))
        discount = F.when(F.col("count") == 1, d1).when(F.col("count") == 2, d2).otherwise(d3)
        contexts = level.groupBy("context").agg(F.sum("count").alias("total"), F.sum(discount).alias("left"))
        contexts = contexts.coalesce(partitions)
        shorter = F.lit(1 / 256)
        level = level.join(contexts, "context")
        if n > 1:
            lower = model.filter((F.col("n") == n - 1) & F.col("p").isNotNull()).select(
                F.col("gram").alias("suffix"), F.col("p").alias("lower"))
            level = (level.withColumn("suffix", F.col("gram").bitwiseAND((1 << 8 * (n - 1)) - 1))
                     .join(lower, "suffix"))
            shorter = F.col("lower")
        p = (F.col("count") - discount + F.col("left") * shorter) / F.col("total")
        rows = (level.select(F.lit(n).alias("n"), "gram", p.alias("p"), F.lit(None).cast("double").alias("backoff"))
                .unionByName(contexts.select(F.lit(n - 1).alias("n"), F.col("context").alias("gram"),
                                             F.lit(None).cast("double").alias("p"),
                                             (F.col("left") / F.col("total")).alias("backoff"))))
        rows = rows.coalesce(partitions).checkpoint()
        model = rows if model is None else model.unionByName(rows)
    return (model.groupBy("n", "gram").agg(F.log(F.max("p")).alias("log_p"),
                                           F.log(F.max("backoff")).alias("log_backoff"))
            .coalesce(partitions))


class _Part:
    """Sorted n-grams of a part of the model and the bytes before the last that it covers."""

    def __init__(self, table: pa.Table, before: np.ndarray):
        keys = table["gram"].to_numpy() | (table["n"].to_numpy().astype(np.int64) << _TAG)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.log_p = table["log_p"].to_numpy()[order]
        self.log_backoff = table["log_backoff"].to_numpy()[order]
        self.before = before

    def _find(self, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, values[at], np.nan)

    def word_scores(self, text: np.ndarray, space: np.ndarray) -> np.ndarray:
        """Log probability of every word, over the bytes that this part covers."""
        gram, longest, word = _grams(text, space)
        covered = np.flatnonzero(self.before[text[:-1]])
        gram, longest, word = gram[covered], longest[covered], word[covered]
        score = np.zeros(len(gram))
        todo = np.arange(len(gram))
        for n in range(ORDER, 0, -1):
            here = todo[longest[todo] >= n]
            key = gram[here] & ((1 << 8 * n) - 1)
            log_p = self._find(key | (n << _TAG), self.log_p)
            missing = np.isnan(log_p)
            score[here[~missing]] += log_p[~missing]
            backoff = self._find((key[missing] >> 8) | ((n - 1) << _TAG), self.log_backoff)
            score[here[missing]] += np.nan_to_num(backoff)
            if n == 1:
                score[here[missing]] -= np.log(256)
            todo = np.concatenate([todo[longest[todo] < n], here[missing]])
        return np.bincount(word, weights=score, minlength=len(space))


def _parts(model: DataFrame) -> Iterator[_Part]:
    """The model in parts of bounded size, one at a time, split by the byte before the predicted one."""
    before = (F.when(F.col("log_p").isNull(), F.col("gram").bitwiseAND(255))
              .otherwise(F.shiftright("gram", 8).bitwiseAND(255)))
    # An n-gram can serve as a prediction and as a context; it goes where either is asked for.
    rows = (model.filter("log_p is not null").withColumn("log_backoff", F.lit(None).cast("double"))
            .unionByName(model.filter("log_backoff is not null").withColumn("log_p", F.lit(None).cast("double")))
            .withColumn("before", F.when(F.col("n") - F.col("log_p").isNotNull().cast("int") > 0, before)))
    sizes = {r["before"]: r["count"] for r in rows.groupBy("before").count().collect()}
    groups, room = [[]], PART_GRAMS
    for byte in range(256):
        if groups[-1] and sizes.get(byte, 0) > room:
            groups.append([])
            room = PART_GRAMS
        groups[-1].append(byte)
        room -= sizes.get(byte, 0)
    for group in groups:
        table = (rows.filter(F.col("before").isNull() | F.col("before").isin(group))
                 .groupBy("n", "gram").agg(F.max("log_p").alias("log_p"), F.max("log_backoff").alias("log_backoff"))
                 .toArrow())
        covered = np.zeros(256, dtype=bool)
        covered[group] = True
        yield _Part(table, covered)


def add_log_probability(docs: DataFrame, model: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``log_p``, the log probability of a text's words, and ``log_p_bytes``, their length.

    Rows stay where they are: the model comes to them, one bounded part after
    the other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    out = docs.withColumns({"log_p": F.lit(0.0), "log_p_bytes": F.lit(0.0)})
    fields = [f for f in docs.schema.fields if f.name not in ("log_p", "log_p_bytes")]
    schema = StructType(fields + [StructField("log_p", DoubleType()), StructField("log_p_bytes", DoubleType())])
    for part in _parts(model):
        shared = spark.sparkContext.broadcast(part)

        def score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                total, size = [np.zeros(0)], [np.zeros(0)]
                for piece in text_slices(batch.column(text_col)):
                    rows = len(piece.offsets) - 1
                    text, space, row, number = _word_bytes(piece)
                    scores = shared.value.word_scores(text, space) if len(space) else np.zeros(0)
                    length = np.diff(np.append(space, len(text) - 1))
                    total.append(np.bincount(row, weights=scores[number], minlength=rows))
                    size.append(np.bincount(row, weights=length[number], minlength=rows))
                kept = [batch.column(f.name) for f in fields]
                log_p = np.concatenate(total) + batch.column("log_p").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    kept + [pa.array(log_p), pa.array(np.concatenate(size))], names=schema.names)

        out = out.select(*schema.names).mapInArrow(score, schema)
    return out


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = QUANTILE) -> DataFrame:
    """Add ``perplexity``, ``threshold`` and ``keep`` to every document.

    Trusted documents are those that ``labels`` (doc_id, quality, toxic) marks
    as good and not toxic.  All of them train the model, and all of them set
    the threshold of their language (languages without any use the threshold
    of all).  A model finds the texts it was trained on too likely, so for the
    thresholds each half is read with a model of the other half.  Texts without words, null ones included, have
    a null perplexity and are rejected.  When no document is trusted, all are
    kept.  Repeated rows give repeated results and all columns are kept,
    but for earlier ones of the names that are added.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    added = ("perplexity", "threshold", "keep", "log_p", "log_p_bytes")
    docs = docs.drop(*added)
    trusted = (labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
               .select(F.col("doc_id").cast("long").alias("trusted_id")).distinct())
    many = trusted.count()
    if many <= BROADCAST_IDS:
        trusted = F.broadcast(trusted)
    half = F.pmod(F.xxhash64("trusted_id"), F.lit(2))
    known = (docs.select(F.col(id_col).cast("long").alias("trusted_id"), lang_col, text_col)
             .join(trusted, "trusted_id", "left_semi"))
    halves = [known.filter(half == i).select(lang_col, F.col(text_col).cast("string").alias("text")) for i in (0, 1)]
    counts = [count_grams(texts).checkpoint() for texts in halves]
    model = kneser_ney(counts[0].unionByName(counts[1]).groupBy("n", "gram")
                       .agg(F.sum("count").alias("count"))).checkpoint()
    if not many or model.isEmpty():
        return docs.withColumns({"perplexity": F.lit(None).cast("double"),
                                 "threshold": F.lit(None).cast("double"), "keep": F.lit(True)})

    surprise = -F.col("log_p") / F.col("log_p_bytes")
    language = F.coalesce(F.col(lang_col).cast("string"), F.lit(""))
    scored = [add_log_probability(texts, kneser_ney(others).checkpoint()) for texts, others in zip(halves, counts[::-1])]
    unseen = (scored[0].unionByName(scored[1]).filter("log_p_bytes > 0")
              .select(language.alias("lang"), surprise.alias("surprise"), "log_p_bytes"))
    typical = F.sum(F.col("surprise") * F.col("log_p_bytes")) / F.sum("log_p_bytes")
    stats = (unseen.cube("lang").agg(
        typical.alias("typical"),
        F.percentile(F.round("surprise", 4), quantile).alias("limit")).collect())  # rounded, so that few values differ
    by_language = {r["lang"]: (r["typical"], r["limit"]) for r in stats}
    overall = by_language.pop(None, (None, None))
    pick = lambda i: F.coalesce(*[F.when(language == lang, F.lit(v[i])) for lang, v in by_language.items()],
                                F.lit(overall[i]).cast("double"))
    missing = F.greatest(F.lit(TYPICAL_BYTES) - F.col("log_p_bytes"), F.lit(0.0))
    smoothed = (-F.col("log_p") + missing * pick(0)) / (F.col("log_p_bytes") + missing)
    perplexity = F.when(F.col("log_p_bytes") > 0, F.exp(smoothed))
    threshold = F.exp(pick(1)) * MARGIN
    return (add_log_probability(docs, model, text_col)
            .withColumns({"perplexity": perplexity, "threshold": threshold})
            .withColumn("keep", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))
            .drop("log_p", "log_p_bytes"))
