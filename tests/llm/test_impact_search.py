"""Top-k search against scoring every pair."""

import math

import numpy as np

from subsight.llm.impact_search import Postings, search_tile, top_k


def _brute(rows, queries, k, scale=256):
    ok = {i: [math.floor(scale * x) for x in v] for i, v in rows
          if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries:
        if q in ok:
            scored = sorted((-sum(a * b for a, b in zip(ok[q], v)), i) for i, v in ok.items() if i != q)[:k]
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored)}
    return out


def test_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 24))
    rows = []
    for i in range(900):
        v = centres[i % 6] + rng.normal(size=24) * 0.6
        rows.append((i, (v / np.linalg.norm(v)).tolist() if i % 4 else rows[i // 2][1] if i else v.tolist()))
    # Odd vectors: missing, with a missing, infinite or undefined part, empty, short and all zero.
    rows += [(901, None), (902, [1.0, None]), (903, [float("inf")] * 24), (904, [float("nan")] * 24),
             (905, []), (906, [0.5]), (950, [0.0] * 24), (1000, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    got = top_k(df, df.where("vec_id % 50 = 0"), "vec_id", "embedding")
    rounded = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert {tuple(r) for r in got.collect()} == _brute(rounded, range(0, 1001, 50), 5)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k(df, df.where("vec_id = 0"), "vec_id", "embedding").collect()] == [
        (0, 1, 1, 256 * 512)]
    assert top_k(df.limit(0), df.limit(0), "vec_id", "embedding").count() == 0


def test_ruled_out_vectors_are_read_no_more():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 48))
    vectors = np.floor(256 * (centres[np.arange(4000) % 40] + 0.2 * rng.normal(size=(4000, 48))) / 7).astype(np.int64)
    postings = Postings(vectors)
    every_posting = sum(int(np.unpackbits(x, axis=0).sum()) for x in postings.lists)
    queries = np.arange(0, 4000, 20)
    scores = vectors[queries] @ vectors.T
    for q, rows in search_tile(vectors[queries], queries, vectors, np.arange(4000), 5, postings):
        scores[q, queries[q]] = -2**60
        best = np.lexsort((np.arange(4000), -scores[q]))[:5]
        assert set(best) <= set(rows)
    searches = -(-len(queries) // 32)
    assert postings.read < 0.6 * searches * every_posting
