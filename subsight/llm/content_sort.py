"""Exact deduplication by sorting a corpus on its texts.

Sampled splitters range-partition the rows by the start of the text, a hash of all of it and the
id, and each partition is sorted (spilling to disk as needed), so equal texts become neighbours.
One pass compares every text with the one before it in full and keeps the first row of each run.
As the id is part of the range key, the copies of one very frequent text spread over many
partitions. Such a run touches the edge of its partition; edge runs, about two per partition, are
merged by their SHA-256 and joined back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.corpus import read_table
from subsight.session import save_table

# Leading characters in the range key; the driver holds a sample of these keys, never of texts.
PREFIX_CHARS = 32
ADDED = ("keep_id {id}, group_size bigint, kept boolean, text_sha256 string, part int, edge boolean")
_DOC, _TEXT, _ID, _HASH = "_doc", "_text", "_id", "_hash"


def _sorted_by_text(docs: DataFrame, id_col: str, text_col: str, keep: str) -> DataFrame:
    """The rows as (other columns, text, id, text hash), equal texts adjacent, best id first."""
    others = [c for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(_TEXT), F.lit(""))
    best_first = F.col(_ID).desc_nulls_last() if keep == "largest" else F.col(_ID).asc_nulls_last()
    start = F.substring(text, 1, PREFIX_CHARS)
    rows = docs.select(F.struct(*others).alias(_DOC), F.col(text_col).alias(_TEXT),
                       F.col(id_col).alias(_ID),
                       F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias(_HASH))
    return (rows.repartitionByRange(start, F.col(_HASH), best_first)
            .sortWithinPartitions(start, F.col(_HASH), text, best_first))


def _mark_runs(batches: Iterator[pa.RecordBatch], survivors_only: bool) -> Iterator[pa.RecordBatch]:
    """Add each row's run of equal texts; only the open run is held back, without its texts."""
    part = TaskContext.get().partitionId()
    open_text, open_rows, open_size, first_hash = None, [], 0, None

    def marked(rows, firsts, sizes, texts, edges):
        # One entry of firsts, sizes, texts and edges per run; rows hold the runs one after another.
        run = np.arange(len(sizes)) if survivors_only else np.repeat(np.arange(len(sizes)), sizes)
        kept = np.zeros(len(run), bool)
        kept[np.arange(len(sizes)) if survivors_only else firsts] = True
        shas = pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts])
        picked = rows.take(pa.array(firsts)) if survivors_only else rows
        keep_ids = rows[_ID].take(pa.array(firsts)).take(pa.array(run))
        added = [keep_ids, pa.array(np.asarray(sizes, np.int64)[run]), pa.array(kept),
                 shas.take(pa.array(run)), pa.array(np.full(len(run), part, np.int32)),
                 pa.array(np.asarray(edges)[run])]
        carried = [picked[_DOC], picked[_TEXT]] if survivors_only else [picked[_DOC]]
        names = [_DOC, _TEXT][:len(carried)] + ["keep_id", "group_size", "kept", "text_sha256", "part", "edge"]
        return pa.RecordBatch.from_arrays(carried + added, names=names)

    def close(edge):
        rows = pa.Table.from_batches(open_rows).combine_chunks().to_batches()[0]
        return marked(rows, [0], [open_size], [open_text], [edge])

    for batch in batches:
        if not len(batch):
            continue
        texts, hashes = pc.fill_null(batch[_TEXT], ""), batch[_HASH].to_numpy()
        first_hash = hashes[0] if first_hash is None else first_hash
        fresh = np.ones(len(batch), bool)
        fresh[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        fresh[0] = open_text is None or texts[0].as_py() != open_text
        starts = np.flatnonzero(fresh)
        small = batch if survivors_only else batch.select([_DOC, _ID])
        head = int(starts[0]) if len(starts) else len(batch)
        if head:
            open_size += head
            if not survivors_only:
                open_rows.append(small.slice(0, head))
        if not len(starts):
            continue
        # A text whose run goes on in another partition has only its own hash between it and the
        # partition's edge, so these runs are the ones to merge later.
        run_hashes = hashes[starts]
        if open_text is not None:
            yield close(bool(open_hash == first_hash or open_hash == run_hashes[0]))
        if len(starts) > 1:
            done = small.slice(head, int(starts[-1]) - head)
            edges = (run_hashes[:-1] == first_hash) | (run_hashes[:-1] == run_hashes[1:])
            yield marked(done, starts[:-1] - head, np.diff(starts),
                         texts.take(pa.array(starts[:-1])).to_pylist(), edges)
        last = int(starts[-1])
        open_text, open_hash, open_size = texts[last].as_py(), hashes[last], len(batch) - last
        open_rows = [small.slice(last, 1 if survivors_only else open_size)]
    if open_text is not None:
        yield close(True)


def _group_edges(rows: DataFrame, keep: str) -> DataFrame:
    """One row per text at a partition's edge: its size, best id and the partition that has it."""
    runs = rows.where("edge").where("kept").select("text_sha256", "keep_id", "group_size", "part")
    # The best id is the largest or smallest one; a null id loses, and a tie goes to the first partition.
    if keep == "largest":
        best, order = F.max_by, F.struct(F.col("keep_id").isNotNull(), "keep_id", -F.col("part"))
    else:
        best, order = F.min_by, F.struct(F.col("keep_id").isNull(), "keep_id", "part")
    # Written first, so that Spark knows its size when it chooses how to join it.
    return save_table(runs.groupBy("text_sha256").agg(
        best("keep_id", order).alias("edge_keep_id"), best("part", order).alias("edge_part"),
        F.sum("group_size").alias("edge_size")), "group_edges")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "largest") -> DataFrame:
    """Per row: its id, keep_id, group_size, kept and text_sha256.

    Rows with equal texts form a group; a null text equals an empty one. The row with the largest
    (or smallest) id, of any type, stays; a null id loses to any other, and of rows that repeat both id and text
    exactly one stays. An empty table gives an empty result; other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = _sorted_by_text(docs.select(id_col, text_col), id_col, text_col, keep)
    runs = save_table(rows.mapInArrow(lambda b: _mark_runs(b, False), (
        f"{_DOC} struct<`{id_col}`: {id_type}>, {ADDED.format(id=id_type)}")), "text_runs")
    out = runs.join(_group_edges(runs, keep), "text_sha256", "left")
    split = F.col("edge_part").isNotNull()
    return out.select(
        F.col(_DOC)[id_col].alias(id_col),
        F.when(split, F.col("edge_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("edge_size", "group_size").alias("group_size"),
        (F.col("kept") & (~split | (F.col("part") == F.col("edge_part")))).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                keep: str = "largest") -> DataFrame:
    """The rows that ``mark_copies`` keeps, with all their columns."""
    id_type = docs.schema[id_col].dataType.simpleString()
    others = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema if f.name != text_col)
    rows = _sorted_by_text(docs, id_col, text_col, keep)
    runs = save_table(rows.mapInArrow(lambda b: _mark_runs(b, True), (
        f"{_DOC} struct<{others}>, {_TEXT} string, {ADDED.format(id=id_type)}")), "distinct_texts")
    out = runs.join(_group_edges(runs, keep), "text_sha256", "left")
    out = out.where("edge_part IS NULL OR edge_part = part")
    return out.select(*[F.col(_TEXT).alias(c) if c == text_col else F.col(_DOC)[c].alias(c)
                        for c in docs.columns])


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stands for its text and the size of their group."""
    return mark_copies(read_table(spark, tables_dir, "documents"))
