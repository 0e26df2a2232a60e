"""Hard negatives against scoring every pair."""

import math
from collections import defaultdict

import numpy as np
import pytest

from subsight.llm import hard_negatives as hn
from subsight.llm import vector_tiles


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 40, 65), (70, 64, 129), (200, 131, 90), (0, 64, 64), (64, 0, 64)])
@pytest.mark.parametrize("size", [200, 2**28])
def test_strassen_is_exact(shape, size):
    rng = np.random.default_rng(shape[0])
    a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
    assert (hn.strassen(a, b) == a @ b).all()


def test_heaps_merge_to_the_best_of_all():
    rng = np.random.default_rng(3)
    scores, ids = rng.integers(0, 12, (30, 500)), rng.permutation(500)
    scores[rng.random(scores.shape) < 0.3] = vector_tiles.NONE
    scores[4] = vector_tiles.NONE
    heaps = vector_tiles.Heaps(30, 7)
    for start, end in [(0, 3), (3, 3), (3, 300), (300, 500)]:
        heaps.merge(scores[:, start:end], ids[start:end])
    for r in range(30):
        want = sorted((-s, i) for s, i in zip(scores[r].tolist(), ids.tolist()) if s != vector_tiles.NONE)[:7]
        got = [(-s, i) for s, i in zip(heaps.scores[r].tolist(), heaps.ids[r].tolist()) if s != vector_tiles.NONE]
        assert got == want


def _brute(rows, anchors, positives=5, negatives=10):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows if label is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, vector in {r[0]: r for r in rows if r[0] in anchors}.values():
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows)
        near = [(i, -s) for s, i, other in scored if other == label and i != a][:positives]
        for p, best in near:
            inside = [(i, -s) for s, i, other in scored if other != label and 30 * best <= -100 * s <= 90 * best]
            out += [(a, p, rank, i, best, s) for rank, (i, s) in enumerate(inside[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_matches_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_tiles, "TILE_CANDIDATES", 64)
    monkeypatch.setattr(vector_tiles, "TILE_QUERIES", 8)
    rng = np.random.default_rng(5)
    centres, rows = rng.normal(size=(5, 40)), []
    for i in range(700):
        v = centres[i % 5] + rng.normal(size=40) * 0.8
        # Every fourth vector is a copy of an earlier one, so scores tie.
        rows.append((i, rows[i // 2][1] if i % 4 == 3 else (v / np.linalg.norm(v)).astype(np.float32).tolist(), i * 7 % 5 % 4))
    # Odd rows: without a vector, component, label or finite value, an empty, a short and a zero vector, a label of its own.
    rows += [(710, None, 1), (720, [1.0, None], 1), (730, [0.5] * 40, None), (740, [float("nan")] * 40, 1), (750, [], 1),
             (760, [0.5], 1), (770, [0.0] * 40, 2), (780, [float("inf")] * 40, 2), (790, [0.25] * 40, 99)]
    if kind == "string":
        rows = [(i, v, None if label is None else f"l{label}") for i, v, label in rows]
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<float>, label {kind}").repartition(5)
    asked = set(range(0, 800, 10))
    got = hn.hard_negatives(df, df.where("vec_id % 10 = 0")).collect()
    assert sorted(map(tuple, got)) == _brute(rows, asked)
    assert len(got) > 100


def test_few_or_no_rows(spark):
    schema = "vec_id long, embedding array<double>, label int, positive int"
    df = spark.createDataFrame([(1, [1.0], 0, 0), (2, [1.0], 0, 0), (3, [0.5], 1, 0)], schema)
    assert [tuple(r) for r in hn.hard_negatives(df, df.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 65536, 32768)]
    assert hn.hard_negatives(df, df.where("vec_id = 3")).count() == 0
    assert hn.hard_negatives(df.limit(0), df.limit(0)).count() == 0
