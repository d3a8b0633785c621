import numpy as np
from pyspark.sql import functions as F

from cinerank.llm.neighbours import hilbert_keys, nearest_neighbours


def test_curve_visits_every_cell_stepping_to_a_neighbour():
    for dims, bits in ((2, 4), (3, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((600, 16)).astype(np.float32).astype(float)
    points[5] = points[10]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    odd = [(700, None, 0), (750, [0.0] * 16, 0), (800, [float("nan")] * 16, 0), (850, [1.0, None] * 8, 0),
           (900, [], 0), (None, points[0].tolist(), 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    found = nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 50):
        score = unit @ unit[q]
        score[q] = -2
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - score[r["vec_id"]]) < 1e-12 for r in own)
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-score)[:5].tolist()))
    assert len(found) == 60 and hits >= 54
    assert nearest_neighbours(df.limit(0), F.col("vec_id") >= 0).count() == 0


def test_repeated_rows_take_one_place(spark):
    points = np.random.default_rng(4).standard_normal((40, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points) for _ in range(6)] + [(7, (-points[7]).tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, F.col("vec_id") == 3, k=5).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4, 5] and len({r["vec_id"] for r in found}) == 5
