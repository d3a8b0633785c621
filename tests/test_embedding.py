"""The hashing encoder and the executor-side embedding job."""

from __future__ import annotations

import numpy as np

from cinerank.operators.embedding import HashingEncoder, embed_text


def test_hashing_encoder_is_unit_length_and_lexical():
    enc = HashingEncoder(64)
    v = enc.encode(["best drama movies", "Best  DRAMA movies!", "space opera", ""])
    assert v.shape == (4, 64) and v.dtype == np.float32
    assert np.allclose(np.linalg.norm(v[:3], axis=1), 1.0, atol=1e-6)
    assert np.allclose(v[0], v[1])
    assert not v[3].any()
    assert v[0] @ v[1] > v[0] @ v[2]


def test_embed_text_keeps_nulls_and_is_partition_independent(spark):
    rows = [(i, None if i % 7 == 0 else f"movie number {i} about {'war' if i % 2 else 'love'}")
            for i in range(200)]
    df = spark.createDataFrame(rows, "id int, text string")
    one = {r["id"]: r["embedding"] for r in embed_text(df.coalesce(1), "text", batch_size=16).collect()}
    many = {r["id"]: r["embedding"] for r in embed_text(df.repartition(7), "text", batch_size=5).collect()}
    assert one.keys() == many.keys() == set(range(200))
    for i in range(200):
        if i % 7 == 0:
            assert one[i] is None and many[i] is None
        else:
            assert len(one[i]) == 384 and np.allclose(one[i], many[i])


class _FixedEncoder:
    """A stand-in for a supplied sentence encoder: text length in one slot."""

    def encode(self, texts):
        return np.array([[float(len(t)), 1.0] for t in texts], dtype=np.float32)


def test_supplied_encoder_runs_on_executors(spark):
    df = spark.createDataFrame([("ab",), ("abcd",), (None,)], "text string")
    got = {r["text"]: r["embedding"] for r in embed_text(df, "text", lambda: _FixedEncoder()).collect()}
    assert got["ab"] == [2.0, 1.0] and got["abcd"] == [4.0, 1.0] and got[None] is None
