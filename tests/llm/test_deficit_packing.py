"""Packing: every token once, full windows, and a steady mixture."""

import os
from collections import defaultdict

import numpy as np
import pytest

from subsight.llm import deficit_packing as dp


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


TEXTS = ["the cat sat on the mat, didn't it? ", "Größe  \n\n\t 12345 — señor! ", "a", "  ", " x 😀 \r\n"]


def _rows():
    rows = [(i, TEXTS[i % 5] * (i % 60), "big" if i % 3 == 0 else f"s{i % 7}") for i in range(600)]
    return rows + [(700, None, None), (701, "", "big"), (702, TEXTS[0] * 3000, "s1"),
                   (703, "one <|endoftext|><|endoftext|> two<|endoftext|>", "s2"), (1, TEXTS[0], "s1")]


@pytest.mark.parametrize("targets", [None, {"big": 0.5, "s1": 0.25, "s2": 0.25}])
def test_tokens_round_trip(spark, tokenizer_dir, targets):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rows = _rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    pieces = dp.pack(df, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), window=512, quantum=64,
                     targets=targets).collect()
    want = sorted([i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows)
    docs, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        docs[p.doc_id].append((p.start, ids, p.doc_tokens))
        windows[p.sequence_id].append((p.offset, p.length))
    repeated = docs.pop(1)
    got = [[i, *(x for _, ids, _ in sorted(ps) for x in ids)] for i, ps in docs.items()]
    assert sorted(got) == [w for w in want if w[0] != 1]
    assert sum(len(ids) for _, ids, _ in repeated) == sum(len(w) - 1 for w in want if w[0] == 1)
    for w, spans in windows.items():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end == 512 or w == max(windows)
    assert sorted(windows) == list(range(len(windows)))


def test_every_window_holds_the_mixture(spark, tokenizer_dir):
    rows = _rows()
    source = {i: s for i, _, s in rows}
    df = spark.createDataFrame(rows[:600], "doc_id long, text string, source string")
    pieces = dp.pack(df, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), window=2048, quantum=64).collect()
    total = sum(p.length for p in pieces)
    share = sum(p.length for p in pieces if source[p.doc_id] == "big") / total
    last = max(p.sequence_id for p in pieces)
    for w in range(last):
        own = sum(p.length for p in pieces if p.sequence_id == w and source[p.doc_id] == "big")
        assert abs(own - share * 2048) <= 2 * 64


def test_turns_far_into_a_huge_corpus():
    weights, totals = [3_000_000_000_001, 7_000_000_000_003], [3_000_000_000_001, 7_000_000_000_003]
    turns = np.array([0, 5, 11_000_000_000])
    got = dp.turn_positions(0, turns, weights, totals, 256)
    for k, p in zip(turns.tolist(), got.tolist()):
        other = -(-((2 * k + 1) * weights[1]) // weights[0]) // 2  # turns with (2j + 1) / w1 < (2k + 1) / w0
        assert p == 256 * (k + other)


def test_empty_table(spark, tokenizer_dir):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert dp.pack(df, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")).count() == 0
