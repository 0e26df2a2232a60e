"""Token files: exact round trips, order of documents and reading a part of a file."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from subsight.llm import token_planes as tp


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("ids", [[], [0], [0] * 9, [1, 255, 256, 65535, 65536, 2**32 - 1], list(range(1003))])
def test_planes_round_trip(bits, ids):
    ids = np.array(ids, np.uint32)
    planes = tp.split_planes(ids, bits)
    assert len(planes) == -(-int(ids.max(initial=0)).bit_length() // bits)
    assert tp.join_planes(planes, len(ids), bits).tolist() == ids.tolist()


@pytest.mark.parametrize("bits", [1, 8])
def test_part_of_a_file(bits):
    ids = np.random.default_rng(1).integers(0, 50_000, 2 * tp.BLOCK_IDS + 77).astype(np.uint32)
    file = tp.TokenFile(tp.encode_file(3, 1, ids, pa.array(["a"]), [len(ids)], bits) + b"\n")
    for start, end in [(0, len(ids)), (5, 9), (tp.BLOCK_IDS - 1, tp.BLOCK_IDS + 1), (tp.BLOCK_IDS, 2 * tp.BLOCK_IDS),
                       (len(ids) - 1, len(ids)), (4, 4)]:
        assert file.ids(start, end).tolist() == ids[start:end].tolist()
    assert (file.part, file.number, file.documents.to_pydict()) == (3, 1, {"id": ["a"], "tokens": [len(ids)]})


@pytest.mark.parametrize("bits", [1, 8])
def test_documents_round_trip(spark, tokenizer_dir, scratch, bits):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    texts = ["the cat sat on the mat, didn't it? ", "Größe  \n\n\t 12345 — señor! ", "#", "  ", "one <|endoftext|> two"]
    rows = [(i * 37 % 1009, texts[i % 5] * (i % 40), i) for i in range(600)]
    # Odd rows: no text, an empty and a very long one, no id, and the same row three times.
    rows += [(2000, None, 0), (2001, "", 0), (-5, texts[0] * 20_000, 0), (None, "x", 0)] + [(2002, "again", 1)] * 3
    random.Random(0).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, part long").repartition(5)
    path = os.path.join(scratch, "tokens")
    tp.write_tokens(df, path, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), plane_bits=bits, file_ids=9000)
    got = sorted(tp.read_tokens(spark, path).collect(), key=lambda r: (r.part, r.number, r.start))
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.id for r in got] == [r[0] for r in want]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for _, text, _ in want]
    end = {}
    for r in got:
        assert r.start == end.get((r.part, r.number), 0) and len(r.ids) == 4 * r.n_tokens
        end[r.part, r.number] = r.start + r.n_tokens
    assert max(number for _, number in end) > 1


def test_starts_count_all_documents_before(spark, tokenizer_dir, small_dir):
    rows = sorted(tp.stored_documents(spark, small_dir).collect())
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert len(rows) == documents
    position = 0
    for r in rows:
        assert r.start == position
        position += r.n_tokens


def test_empty_table(spark, tokenizer_dir, scratch):
    path = os.path.join(scratch, "tokens")
    df = spark.createDataFrame([], "doc_id long, text string")
    tp.write_tokens(df, path, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    assert tp.read_tokens(spark, path).count() == 0
