"""Tiles of quantised vectors that meet tiles of queries, shared by the exact vector searches.

Candidates are packed into tiles and shuffled once; the much fewer queries are copied to each group
of them. What a query has found so far is kept in heaps that merge over tiles and tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_QUERIES = 1024
TILE_CANDIDATES = 8192
# Candidates that stay together in one task; all queries are copied to each such group.
GROUP_CANDIDATES = 1 << 17
NONE = np.iinfo(np.int64).min


class Heaps:
    """Per row the ``k`` highest scores met so far, ties to the smaller id, and whose they are."""

    def __init__(self, rows: int, k: int):
        self.scores = np.full((rows, k), NONE)
        self.ids = np.zeros((rows, k), np.int64)

    def merge(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in more scores, ``NONE`` for those that don't count, of one row of ids or one for each."""
        k, ids = self.scores.shape[1], np.broadcast_to(ids, scores.shape)
        # Whatever lies below the k-th score of the new ones can't get in, which leaves few to sort.
        if scores.shape[1] > k:
            least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
            row, col = np.nonzero((scores >= np.maximum(least, self.scores[:, -1])[:, None]) & (scores > NONE))
        else:
            row, col = np.nonzero(scores > NONE)
        old_row, old_col = np.nonzero(self.scores > NONE)
        all_rows = np.concatenate([old_row, row])
        all_scores = np.concatenate([self.scores[old_row, old_col], scores[row, col]])
        all_ids = np.concatenate([self.ids[old_row, old_col], ids[row, col]])
        order = np.lexsort((all_ids, -all_scores, all_rows))
        all_rows = all_rows[order]
        place = np.arange(len(order)) - np.searchsorted(all_rows, all_rows)
        best = place < k
        self.scores[all_rows[best], place[best]] = all_scores[order][best]
        self.ids[all_rows[best], place[best]] = all_ids[order][best]


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, label: Column | None = None) -> DataFrame:
    """(id, label, vector) of the rows whose id and vector are there and all components finite."""
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.select(F.col(id_col).cast("bigint").alias("id"), (F.lit(0) if label is None else label).cast("bigint").alias("label"),
                     vector.alias("vector")).where(F.col("id").isNotNull() & vector.isNotNull() & ~bad)


def _pack(batches: Iterator[pa.RecordBatch], scale: int, size: int) -> Iterator[pa.RecordBatch]:
    """Tiles of up to ``size`` quantised vectors; a shorter vector is filled up with zeros."""
    rest = []

    def tile(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        vectors = rows["vector"].chunk(0)
        lengths = np.diff(vectors.offsets.to_numpy())
        matrix = np.zeros((len(rows), int(lengths.max(initial=0))), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(
            vectors.flatten().to_numpy(zero_copy_only=False) * scale)
        kind = next(t for t in (np.int16, np.int32, np.int64)
                    if matrix.min(initial=0) >= np.iinfo(t).min and matrix.max(initial=0) <= np.iinfo(t).max)
        limits = [rows["limits"].chunk(0).flatten().to_numpy()] if "limits" in rows.column_names else []
        return pa.RecordBatch.from_pydict({
            "n": pa.array([len(rows)], pa.int32()), "bytes": pa.array([np.dtype(kind).itemsize], pa.int32()),
            "ids": [rows["id"].to_numpy().tobytes()], "labels": [rows["label"].to_numpy().tobytes()],
            "matrix": [matrix.astype(kind).tobytes()], "limits": [b"".join(x.tobytes() for x in limits)]})

    for batch in batches:
        rest.append(batch)
        if sum(map(len, rest)) >= size:
            rows = pa.Table.from_batches(rest)
            full = len(rows) - len(rows) % size
            for start in range(0, full, size):
                yield tile(rows.slice(start, size))
            rest = rows.slice(full).to_batches()
    if sum(map(len, rest)):
        yield tile(pa.Table.from_batches(rest))


TILE = "n int, bytes int, ids binary, labels binary, matrix binary, limits binary"


def unpack(tile: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    matrix = np.frombuffer(tile["matrix"], f"<i{tile['bytes']}").astype(np.int64).reshape(tile["n"], -1)
    limits = np.frombuffer(tile["limits"], np.int64).reshape(tile["n"], -1)
    return np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["labels"], np.int64), matrix, limits


def placed_tiles(candidates: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """(tiles of candidates with their group, number of groups)."""
    groups = max(candidates.sparkSession.sparkContext.defaultParallelism, -(-candidates.count() // GROUP_CANDIDATES))
    tiles = candidates.mapInArrow(lambda b: _pack(b, scale, TILE_CANDIDATES), TILE).select(F.struct("*").alias("candidates"))
    return tiles.withColumn("group", F.pmod(F.xxhash64("candidates.ids"), F.lit(groups)).cast("int")), groups


def meet(queries: DataFrame, placed: tuple[DataFrame, int], scale: int, search: Callable[[Iterator[dict]], Iterator[pa.RecordBatch]],
         schema: str) -> DataFrame:
    """What ``search`` finds in pairs of tiles, given one at a time; the same queries come in a row."""
    tiles, groups = placed
    copied = queries.mapInArrow(lambda b: _pack(b, scale, TILE_QUERIES), TILE).select(
        F.struct("*").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in range(len(batch)):
                yield {side: batch[side][row].as_py() for side in ("queries", "candidates")}

    return copied.join(tiles.hint("merge"), "group").select("queries", "candidates").mapInArrow(lambda b: search(pairs(b)), schema)
