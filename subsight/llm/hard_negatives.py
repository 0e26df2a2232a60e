"""Hard negatives: for an anchor and each of its best matches, what is nearly as near but labelled differently.

Vectors are quantised to whole numbers and packed into tiles. Every tile of anchors meets every tile
of candidates, which are shuffled once and stay in place while the much fewer anchors are copied to
them. A pair of tiles is multiplied by Strassen's recursion in whole numbers, so scores are exact.
Each anchor keeps heaps of its best candidates so far; heaps over different tiles merge into the
heap over all of them, so only heaps leave a task. A first pass finds each anchor's positives, a
second one the best negatives in the window of scores that each positive allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.llm.vector_tiles import NONE, Heaps, meet, placed_tiles, unpack, usable_vectors
from subsight.session import save_table

# Matrices with a side of at most this length are multiplied directly.
LEAF = 32


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Products of floats are far quicker, and exact as long as no sum can pass 2**53.
    largest = [max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of int64 matrices; sides of odd length are filled up with zeros."""
    (rows, inner), cols = a.shape, b.shape[1]
    if min(rows, inner, cols) <= LEAF:
        return _direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, cols % 2)))
    r, i, c = (n // 2 for n in (a.shape[0], a.shape[1], b.shape[1]))
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c], out[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    out[r:, :c], out[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :cols]


def _scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    width = min(anchors.shape[1], candidates.shape[1])
    return strassen(anchors[:, :width], np.ascontiguousarray(candidates[:, :width].T))


def _search(pairs: Iterator[dict], k: int, window: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    """Heaps over the candidates of this task: of positives, or of negatives for each positive score."""
    def heaps_of(ids: np.ndarray, heaps: list[Heaps]) -> pa.RecordBatch:
        found = []
        for p, heap in enumerate(heaps):
            row, col = np.nonzero(heap.scores > NONE)
            found.append((ids[row], np.full(len(row), p, np.int32), heap.ids[row, col], heap.scores[row, col]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                          names=["anchor_id", "positive", "other_id", "score"])

    last, ids, limits, heaps = None, None, None, []
    for pair in pairs:
        if pair["queries"]["ids"] != last:  # the same anchors meet all candidates of a group in a row
            if heaps:
                yield heaps_of(ids, heaps)
            last = pair["queries"]["ids"]
            ids, labels, matrix, limits = unpack(pair["queries"])
            heaps = [Heaps(len(ids), k) for _ in range(limits.shape[1] if window else 1)]
        other_ids, other_labels, others, _ = unpack(pair["candidates"])
        scores = _scores(matrix, others)
        same = labels[:, None] == other_labels
        if window is None:
            heaps[0].merge(np.where(same & (ids[:, None] != other_ids), scores, NONE), other_ids)
            continue
        for p, heap in enumerate(heaps):
            positive = limits[:, p, None]
            inside = (window[0] * positive <= 100 * scores) & (100 * scores <= window[1] * positive)
            heap.merge(np.where(inside & ~same & (positive > NONE), scores, NONE), other_ids)
    if heaps:
        yield heaps_of(ids, heaps)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product with the anchor, of components taken as floor(scale * x). An
    anchor's positives are its ``positives`` best other rows of the same label; for each, its
    ``negatives`` best rows of another label that score ``least`` to ``most`` percent of the
    positive are returned, or all if there are fewer. Ties go to the smaller id. Rows take no part
    if their id, label or vector is null or a component is null or not finite. Ids are whole
    numbers; anchors that repeat an id count once, other rows are counted each. An anchor without
    a positive or negative, and an empty table, give no rows. Labels may be of any type that can be
    hashed; other columns are ignored.
    """
    def labelled(df: DataFrame) -> DataFrame:
        whole = dict(df.dtypes)[label_col] in ("tinyint", "smallint", "int", "bigint")
        return usable_vectors(df.where(F.col(label_col).isNotNull()), id_col, vector_col,
                              F.col(label_col) if whole else F.xxhash64(label_col))

    placed = placed_tiles(labelled(vectors), scale)

    def search(asked: DataFrame, k: int, window: tuple[int, int] | None) -> DataFrame:
        found = meet(asked, placed, scale, lambda pairs: _search(pairs, k, window),
                     "anchor_id bigint, positive int, other_id bigint, score bigint")
        best = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    asked = labelled(anchors).dropDuplicates(["id"])
    near = save_table(search(asked, positives, None).select(
        "anchor_id", (F.col("rank") - 1).alias("positive"), F.col("other_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    ranked = F.transform(F.array_sort(F.collect_list(F.struct("positive", "positive_score"))), lambda p: p["positive_score"])
    filled = F.concat(ranked, F.array_repeat(F.lit(NONE), positives))
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(F.slice(filled, 1, positives).alias("limits"))
    return search(asked.join(limits, "id"), negatives, (least, most)).join(near, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
