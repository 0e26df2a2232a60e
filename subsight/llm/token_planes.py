"""Token ids in compressed binary files, split into bit or byte planes.

A file holds the ids of whole documents, one after another in ascending order of document id. Fixed
blocks of ids are transposed into planes, so that the steady high bits lie together, and each plane
is compressed with zstandard. The planes are followed by two Arrow streams, an index of documents
(id, number of token ids) and an index of blocks (place in the file, ids, size of each plane), and
by ``TAIL``: the file's place in the order of files and where both indexes start. A reader that
wants some ids seeks and decompresses only their blocks.

The files are written through Spark's text writer, a record each, so they are committed with their
task to any file system that Spark can write to; each ends with the writer's newline.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.llm.corpus import read_table
from subsight.llm.deficit_packing import load_tokenizer
from subsight.session import fresh_dir, save_table

BLOCK_IDS = 1 << 16
# A file is closed after the document that brings it to this many ids or documents.
FILE_IDS = 1 << 24
FILE_DOCS = 1 << 20
END_ID = 2
# Part and number of the file, bits of a plane, start of the documents' index and of the blocks' index.
TAIL = struct.Struct("<IIIQQ")


def split_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """Planes of 1 or 8 bits, lowest first, up to the highest one that is not all zero."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little"), axis=0)
    used = -(-int(ids.max(initial=0)).bit_length() // bits)
    return [planes[:, p].tobytes() for p in range(used)]


def join_planes(planes: list[bytes], n: int, bits: int) -> np.ndarray:
    """The ``n`` ids of these planes."""
    out = np.zeros((n, 32 // bits), np.uint8)
    for p, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        out[:, p] = np.unpackbits(values, count=n) if bits == 1 else values
    if bits == 1:
        out = np.packbits(out, axis=1, bitorder="little")
    return out.reshape(-1).view("<u4")


def _stream(table: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(table)
    return sink.getvalue().to_pybytes()


def encode_file(part: int, number: int, ids: np.ndarray, doc_ids: pa.Array, lengths: list[int],
                bits: int) -> bytes:
    """One file of documents, given all their ids in a row."""
    compressor = zstandard.ZstdCompressor(level=3)
    body, at, blocks = [], 0, {"at": [], "ids": [], "planes": []}
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start:start + BLOCK_IDS]
        planes = [compressor.compress(p) for p in split_planes(block, bits)]
        for name, value in zip(blocks, (at, len(block), [len(p) for p in planes])):
            blocks[name].append(value)
        body += planes
        at += sum(map(len, planes))
    documents = _stream(pa.record_batch({"id": doc_ids, "tokens": pa.array(lengths, pa.int64())}))
    index = _stream(pa.record_batch({"at": pa.array(blocks["at"], pa.int64()), "ids": pa.array(blocks["ids"], pa.int64()),
                                     "planes": pa.array(blocks["planes"], pa.list_(pa.int32()))}))
    return b"".join([*body, documents, index, TAIL.pack(part, number, bits, at, at + len(documents))])


class TokenFile:
    """Reads one file, given as bytes or any buffer such as a memory map."""

    def __init__(self, content):
        self.content = memoryview(content)
        end = len(self.content) - 1 - TAIL.size
        self.part, self.number, self.bits, documents, index = TAIL.unpack(self.content[end:-1])
        self.documents = pa.ipc.open_stream(self.content[documents:index]).read_all()
        self.blocks = pa.ipc.open_stream(self.content[index:end]).read_all().to_pydict()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` - 1 of the file; only their blocks are decompressed."""
        decompressor, out = zstandard.ZstdDecompressor(), [np.zeros(0, "<u4")]
        for b in range(start // BLOCK_IDS, -(-end // BLOCK_IDS)):
            at, planes = self.blocks["at"][b], []
            for size in self.blocks["planes"][b]:
                planes.append(decompressor.decompress(self.content[at:at + size]))
                at += size
            block = join_planes(planes, self.blocks["ids"][b], self.bits)
            out.append(block[max(0, start - b * BLOCK_IDS):end - b * BLOCK_IDS])
        return np.concatenate(out)


def _encode(batches: Iterator[pa.RecordBatch], ranks_file: str, bits: int, file_ids: int) -> Iterator[pa.RecordBatch]:
    """A partition's documents as files of bounded size, one record each."""
    encoder, part, number = load_tokenizer(ranks_file), TaskContext.get().partitionId(), 0
    tokens, lengths, doc_ids, filled = [], [], [], 0

    def close() -> pa.RecordBatch:
        content = encode_file(part, number, np.concatenate(tokens), pa.concat_arrays(doc_ids), lengths, bits)
        # The text writer takes strings and writes their bytes as they are.
        sizes = pa.py_buffer(np.array([0, len(content)], np.int32))
        return pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.string(), 1, [None, sizes, pa.py_buffer(content)])], ["value"])

    for batch in batches:
        taken = 0
        for row, text in enumerate(batch["text"], 1):
            ids = encoder.encode(text.as_py() or "", allowed_special="all") + [END_ID]
            tokens.append(np.array(ids, np.uint32))
            lengths.append(len(ids))
            filled += len(ids)
            if filled >= file_ids or len(lengths) == FILE_DOCS:
                doc_ids.append(batch["id"].slice(taken, row - taken))
                yield close()
                tokens, lengths, doc_ids, filled, taken, number = [], [], [], 0, row, number + 1
        doc_ids.append(batch["id"].slice(taken))
    if lengths:
        yield close()


def write_tokens(docs: DataFrame, path: str, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
                 plane_bits: int = 8, file_ids: int = FILE_IDS) -> None:
    """Encode every whole text and write the ids, each document's followed by an end id, to a new folder.

    Documents are in ascending order of id over all files, a null id first. A null text counts as
    empty and is an end id alone; repeated rows are written each, and rows that share an id are in
    order of their text. An empty table gives no token files. Other columns are ignored. A document
    is never cut, so a file exceeds ``file_ids`` ids by less than its last document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")
    files = ordered.mapInArrow(lambda b: _encode(b, ranks_file, plane_bits, file_ids), "value string")
    files.write.option("maxRecordsPerFile", 1).text(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            file = TokenFile(content.as_buffer())
            ends = np.cumsum(file.documents["tokens"].to_numpy())
            first = 0
            while first < len(ends):  # about a block's ids at a time, in whole documents
                start = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, start + 16 * BLOCK_IDS, "right")))
                rows, bounds = file.documents.slice(first, last - first).combine_chunks(), ends[first:last]
                sizes = np.append(0, bounds - start) * 4
                ids = pa.Array.from_buffers(pa.large_binary(), last - first, [
                    None, pa.py_buffer(sizes), pa.py_buffer(file.ids(start, int(bounds[-1])))])
                yield pa.RecordBatch.from_arrays(
                    [rows["id"].chunk(0), pa.array([file.part] * len(rows), pa.int64()),
                     pa.array([file.number] * len(rows), pa.int64()), pa.array(start + sizes[:-1] // 4),
                     rows["tokens"].chunk(0), ids.cast(pa.binary())],
                    names=["id", "part", "number", "start", "n_tokens", "ids"])
                first = last


def read_tokens(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Per document of a folder of token files: id, part and number of its file, start there, n_tokens and ids.

    Files are in order of (part, number). ``ids`` holds little-endian unsigned 32-bit token ids.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(_decode, f"id {id_type}, part bigint, number bigint, start bigint, n_tokens bigint, ids binary")


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents table as token files, read them back and say where each document's ids lie."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    path = fresh_dir(spark, "token_files")
    write_tokens(read_table(spark, tables_dir, "documents"), path, ranks_file)
    stored = save_table(read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "stored_documents")
    # One row per file, each of millions of ids.
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("part", "number").agg(F.sum("n_tokens").alias("n")).select(
        "part", "number", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return stored.join(files, ["part", "number"]).select(
        F.col("id").alias("doc_id"), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
