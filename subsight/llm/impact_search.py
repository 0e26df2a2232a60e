"""Exact top-k inner-product search over an impact-ordered index, a score at a time.

Vector components are quantised to whole numbers. Posting list (component, b) of a tile of vectors
names those whose component, counted from the tile's lowest, has bit b set; each posting is worth
2**b times the query's component. A search reads the lists of all components by descending b. After
each level, what the lower lists can still add is bounded, so a vector whose upper bound is below a
query's k-th best lower bound is out for good, and its postings are read no more. Queries that lie
together are searched together, as they rule out the same vectors. A search stops early only on
that proof, and the vectors left are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.llm.corpus import read_table
from subsight.llm.vector_tiles import NONE, Heaps, meet, placed_tiles, unpack, usable_vectors

# Queries searched together, and the directions by which they are put in order.
TOGETHER, DIRECTIONS = 32, 12
# Exact scoring replaces further lists once this many vectors per wanted result are left.
FEW = 8


class Postings:
    """Posting lists of a tile of vectors, as one bitmap of vectors per component and bit."""

    def __init__(self, vectors: np.ndarray):
        self.low = vectors.min(axis=0, initial=0)
        shifted = vectors - self.low
        self.bits = int(shifted.max(initial=0)).bit_length()
        self.lists = [np.packbits((shifted >> b) & 1 > 0, axis=0) for b in range(self.bits)]
        self.read = 0

    def level(self, bit: int, vectors: np.ndarray) -> np.ndarray:
        """Which of these vectors the lists of one bit name, by component."""
        named = (self.lists[bit][vectors >> 3] >> (7 - (vectors & 7))[:, None].astype(np.uint8)) & 1
        self.read += int(named.sum())
        return named.astype(np.float64)


def near_order(queries: np.ndarray) -> np.ndarray:
    """An order of the queries in which those that point the same way lie together."""
    directions = np.random.default_rng(0).normal(size=(queries.shape[1], DIRECTIONS))
    sides = queries @ directions > 0
    return np.argsort(sides @ (1 << np.arange(DIRECTIONS)), kind="stable")


def search_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, k: int,
                postings: Postings) -> Iterator[tuple[int, np.ndarray]]:
    """(query's row, rows of the vectors that may be among its ``k`` best of the tile)."""
    gain, loss = np.maximum(queries, 0).sum(axis=1), np.minimum(queries, 0).sum(axis=1)
    # Only float sums below 2**53 are exact; components beyond that go straight to exact scoring.
    exact = postings.bits + int(np.abs(queries).max(initial=0)).bit_length() + queries.shape[1].bit_length() <= 52
    order = near_order(queries)
    for start in range(0, len(order), TOGETHER):
        own, left = order[start:start + TOGETHER], np.arange(len(vectors))
        known = np.repeat((queries[own] @ postings.low).astype(np.float64)[:, None], len(left), axis=1)
        known[query_ids[own][:, None] == vector_ids] = -np.inf
        for bit in range(postings.bits - 1, -1, -1):
            if not exact or len(left) <= FEW * k or not len(own):
                break
            known += np.ldexp(queries[own].astype(np.float64), bit) @ postings.level(bit, left).T
            rest = float((1 << bit) - 1)
            floor = -np.partition(-known, k - 1, axis=1)[:, k - 1] + rest * loss[own]
            possible = known + (rest * gain[own])[:, None] >= floor[:, None]
            settled = (possible.sum(axis=1) <= FEW * k) | (bit == 0)
            yield from ((int(own[i]), left[possible[i]]) for i in np.flatnonzero(settled))
            own, possible, known = own[~settled], possible[~settled], known[~settled]
            still = possible.any(axis=0)
            left, known = left[still], known[:, still]
        yield from ((int(q), left) for q in own)


def _search(pairs: Iterator[dict], k: int) -> Iterator[pa.RecordBatch]:
    """Heaps of each query over the candidates of this task."""
    def found(ids: np.ndarray, heaps: Heaps) -> pa.RecordBatch:
        row, col = np.nonzero(heaps.scores > NONE)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[row], heaps.ids[row, col], heaps.scores[row, col])],
                                          names=["query_id", "vec_id", "score"])

    last, ids, heaps = None, None, None
    for pair in pairs:
        if pair["queries"]["ids"] != last:
            if heaps:
                yield found(ids, heaps)
            last = pair["queries"]["ids"]
            ids, _, queries, _ = unpack(pair["queries"])
            heaps = Heaps(len(ids), k)
        vector_ids, _, vectors, _ = unpack(pair["candidates"])
        width = min(queries.shape[1], vectors.shape[1])
        asked, vectors = queries[:, :width], vectors[:, :width]
        scores, best = np.full((len(ids), k), NONE), np.zeros((len(ids), k), np.int64)
        for q, rows in search_tile(asked, ids, vectors, vector_ids, k, Postings(vectors)):
            rows = rows[vector_ids[rows] != ids[q]]
            exact = vectors[rows] @ asked[q]
            top = np.lexsort((vector_ids[rows], -exact))[:k]
            scores[q, :len(top)], best[q, :len(top)] = exact[top], vector_ids[rows][top]
        heaps.merge(scores, best)
    if heaps:
        yield found(ids, heaps)


def top_k(vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 5,
          scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products of every query.

    Components are taken as floor(scale * x). A vector that is null or has null or non-finite
    components takes no part. A query never meets rows with its own id, ties go to the smaller id,
    and queries that repeat an id count once. With fewer than ``k`` other vectors all are returned.
    """
    asked = usable_vectors(queries, id_col, vector_col).dropDuplicates(["id"])
    found = meet(asked, placed_tiles(usable_vectors(vectors, id_col, vector_col), scale), scale, lambda pairs: _search(pairs, k),
                 "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The five best matches of every ``every``-th embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), "vec_id", "embedding")
