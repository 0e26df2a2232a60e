"""Packing a corpus into token windows that all hold the same mixture of sources.

Every source is a queue of tokens: its documents one after another, each followed by an end
token. Deficit round-robin serves the queues in turns of up to ``quantum`` tokens: a queue earns
credit in proportion to its target and is served when a turn is paid for, so what one window owes
a source is carried to the next. Turn k of a queue with weight w falls due at (k + 1/2) / w, hence
the number of turns served before it is a count per queue, and each document finds the windows of
its own tokens without a pass over the others. Only token counts per partition and source are
gathered. Documents are cut wherever a turn or a window ends; nothing is dropped, and every window
but the last is full.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.llm.corpus import read_table
from subsight.session import save_table

WINDOW = 2048
QUANTUM = 256
END_ID = 1
# How byte-level BPE cuts a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=1)
def load_tokenizer(ranks_file: str):
    """A byte-level BPE encoder from a file of base64 tokens and ranks.

    Tokens added to the vocabulary, which stand for themselves in a text, come from the JSON file of
    the same name.
    """
    import tiktoken
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as described:
        added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=added)


def _tokenize(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    """Token ids of every text, and where they start among the partition's tokens of their queue."""
    encoder, part, filled = load_tokenizer(ranks_file), TaskContext.get().partitionId(), {}
    dtype = np.min_scalar_type(encoder.n_vocab)
    for batch in batches:
        ids, starts, lengths = [], [], []
        for queue, text in zip(batch["queue"].to_pylist(), batch["text"]):
            tokens = np.array(encoder.encode(text.as_py() or "", allowed_special="all") + [END_ID], dtype)
            ids.append(tokens.tobytes())
            starts.append(filled.get(queue, 0))
            lengths.append(len(tokens))
            filled[queue] = starts[-1] + len(tokens)
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"], "queue": batch["queue"], "part": pa.array([part] * len(ids), pa.int32()),
            "start": pa.array(starts, pa.int64()), "tokens": pa.array(lengths, pa.int64()),
            "width": pa.array([dtype.itemsize] * len(ids), pa.int32()), "ids": pa.array(ids, pa.binary())})


def _floor_product(a: np.ndarray, b: int, c: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(a * b / c) and the remainder, also where a * b passes 64 bits (quotients below 2**51)."""
    quotient = np.floor(a.astype(np.float64) * (b / c)).astype(np.int64)
    with np.errstate(over="ignore"):
        rest = a * np.int64(b) - quotient * np.int64(c)  # wraps twice, so the small difference is exact
    return quotient + rest // c, rest % c


def turn_positions(queue: int, turns: np.ndarray, weights: list[int], totals: list[int],
                   quantum: int) -> np.ndarray:
    """Tokens of all queues served before each of these turns of a queue."""
    position = turns * quantum
    for other, (weight, total) in enumerate(zip(weights, totals)):
        if other != queue:
            due, rest = _floor_product(2 * turns + 1, weight, weights[queue])
            if other > queue:  # of turns due together, the lower queue's is first
                due -= rest == 0
            position = position + np.minimum((due + 1) // 2 * quantum, total)
    return position


def _cut(batches: Iterator[pa.RecordBatch], queues: list[str], weights: list[int], totals: list[int],
         window: int, quantum: int) -> Iterator[pa.RecordBatch]:
    """Cut documents into pieces, each in one window."""
    number = {q: i for i, q in enumerate(queues)}
    for batch in batches:
        if not len(batch):
            continue
        begin, tokens = (batch[c].to_numpy() for c in ("start", "tokens"))
        begin = begin + batch["before"].to_numpy()
        first, last = begin // quantum, (begin + tokens - 1) // quantum
        doc = np.repeat(np.arange(len(batch)), last - first + 1)
        turn = np.arange(len(doc)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1)
        turn += first[doc]
        start = np.maximum(begin[doc], turn * quantum)
        position = start - turn * quantum
        queue = np.array([number[q] for q in batch["queue"].to_pylist()])[doc]
        for q in np.unique(queue):
            position[queue == q] += turn_positions(int(q), turn[queue == q], weights, totals, quantum)
        end = np.minimum((begin + tokens)[doc], (turn + 1) * quantum)
        # A turn that runs over the end of a window is cut there; turns that follow on are joined.
        over = position // window < (position + end - start - 1) // window
        rest = np.flatnonzero(over)
        border = start[rest] + window - position[rest] % window
        doc, position = np.insert(doc, rest + 1, doc[rest]), np.insert(position, rest + 1, position[rest] + border - start[rest])
        start = np.insert(start, rest + 1, border)
        follows = np.zeros(len(doc), bool)
        follows[1:] = ((doc[1:] == doc[:-1]) & (position[1:] % window > 0)
                       & (position[1:] - position[:-1] == start[1:] - start[:-1]))
        doc, position, start = doc[~follows], position[~follows], start[~follows] - begin[doc[~follows]]
        length = np.append(start[1:], 0) - start
        final = np.append(doc[1:] != doc[:-1], True)
        length[final] = tokens[doc[final]] - start[final]
        widths = batch["width"].to_pylist()
        flat = np.concatenate([np.frombuffer(b.as_buffer(), f"<u{w}") for b, w in zip(batch["ids"], widths)])
        offsets = np.append(0, np.cumsum(length * 4))
        ids = pa.Array.from_buffers(pa.large_binary(), len(doc), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat.astype("<u4"))]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]),
             pa.array(position // window), pa.array(position % window), ids],
            names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
         queue_col: str = "source", targets: dict[str, float] | None = None, window: int = WINDOW,
         quantum: int = QUANTUM) -> DataFrame:
    """Pieces of all documents: id, start, length, doc_tokens, sequence_id, offset and ids.

    ``ids`` holds little-endian unsigned 32-bit token ids. ``targets`` are token shares per queue;
    without them each queue gets its share of the corpus, so all run dry together. With them, a
    queue that runs dry leaves its turns to the others. A null text counts as empty and is packed
    as an end token alone; documents without a queue share one; repeated rows are packed each. An
    empty table gives no pieces. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(queue_col).cast("string"), F.lit("")).alias("queue"),
                       F.col(text_col).alias("text"))
    tokens = save_table(rows.mapInArrow(lambda b: _tokenize(b, ranks_file), (
        f"id {id_type}, queue string, part int, start bigint, tokens bigint, width int, ids binary")), "tokens")
    per_part = tokens.groupBy("queue", "part").agg(F.sum("tokens").alias("n"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = save_table(per_part.select("queue", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                        "queue_starts")
    # One row per source of the mixture.
    totals = {r["queue"]: r["n"] for r in per_part.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    queues = sorted(totals)
    shares = totals if targets is None else {q: round(1e9 * targets.get(q, 0)) for q in queues}
    weights = [max(1, shares[q]) for q in queues]
    counts = [totals[q] for q in queues]
    return tokens.join(starts, ["queue", "part"]).mapInArrow(
        lambda b: _cut(b, queues, weights, counts, window, quantum),
        f"id {id_type}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
        "ids binary").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the documents table goes, with a checksum of each piece's ids."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, tables_dir, "documents"), ranks_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
