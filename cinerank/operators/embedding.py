"""Text embeddings computed on the executors with a supplied encoder.

An encoder is any object with ``encode(texts: list[str]) -> array (n, dim)``,
for example a sentence-transformers model.  It is given as a zero-argument
factory, pickled to the executors and called once per Python worker, so a
model is loaded once per worker rather than once per row or batch.  Texts
travel in Arrow batches through an iterator pandas UDF and are encoded
``batch_size`` at a time.  Null text gives a null vector.

``HashingEncoder`` is the offline default: signed feature hashing of word
unigrams and bigrams (Weinberger et al., "Feature Hashing for Large Scale
Multitask Learning", 2009), L2-normalized.  It is lexical, not semantic:
texts sharing words are close, paraphrases are not.  Use a trained
sentence encoder where meaning matters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinerank.session import ship_package

DEFAULT_DIM = 384
DEFAULT_BATCH = 64

_WORD = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    """Signed hashing of word unigrams and bigrams into ``dim`` buckets."""

    def __init__(self, dim: int = DEFAULT_DIM, seed: int = 0):
        self.dim = int(dim)
        self.seed = int(seed)

    def _features(self, text: str) -> list[str]:
        words = _WORD.findall(text.lower())
        return words + [f"{a} {b}" for a, b in zip(words, words[1:])]

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, text in enumerate(texts):
            for feat in self._features(text):
                h = xxhash.xxh64_intdigest(feat, seed=self.seed)
                out[i, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.where(norms > 0, norms, 1.0)


def hashing_encoder(dim: int = DEFAULT_DIM) -> Callable[[], HashingEncoder]:
    """Factory of the offline default encoder."""
    return lambda: HashingEncoder(dim)


_LOADED: dict = {}


def _encoder_of(factory) -> object:
    """The factory's encoder, built once per Python worker process.

    Every task unpickles its own copy of the factory, so the cache is keyed
    by the factory's pickled form; a reused worker then finds the encoder
    it built for an earlier task instead of loading the model again.
    """
    key = hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = factory()
    return _LOADED[key]


def _encode_udf(factory, batch_size: int):
    @pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder_of(factory)
        for texts in batches:
            out = pd.Series([None] * len(texts), dtype=object)
            present = texts.notna().to_numpy()
            idx = np.flatnonzero(present)
            values = texts.to_numpy()
            for start in range(0, len(idx), batch_size):
                chunk = idx[start:start + batch_size]
                vecs = np.asarray(encoder.encode([values[j] for j in chunk]), dtype=np.float32)
                for j, v in zip(chunk, vecs):
                    out.iat[j] = v
            yield out
    return encode


def embed_text(df: DataFrame, col: str | Column, factory=None, batch_size: int = DEFAULT_BATCH,
               out: str = "embedding") -> DataFrame:
    """Add ``out``, the encoder's vector of the text in ``col`` (null for null text)."""
    ship_package(df.sparkSession)
    factory = factory or hashing_encoder()
    text = F.col(col) if isinstance(col, str) else col
    return df.withColumn(out, _encode_udf(factory, batch_size)(text))
