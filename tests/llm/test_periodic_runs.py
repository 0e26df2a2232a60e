"""Periodic runs against a search of every stretch and period."""

import hashlib
import random

import numpy as np
import pytest

from subsight.llm import periodic_runs as pr


def _brute(words):
    """Runs by walking along every period; the least period of a stretch counts."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(6, 4 * q):
                found.setdefault((start, end - start + q), q)
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def _text(rng, n, letters):
    words = []
    while len(words) < n:
        piece = [rng.choice(letters) for _ in range(rng.randint(1, 12))]
        words += piece * rng.choice([1, 1, 2, 4, 5, 9])
    return words[:n]


def test_cover_has_all_differences():
    assert {(a - b) % pr.CYCLE for a in pr.COVER for b in pr.COVER} == set(range(pr.CYCLE))


@pytest.mark.parametrize("letters", ["a", "ab", "abcd", "abcdefghijklmnop"])
def test_runs_match_brute_force(letters, monkeypatch):
    monkeypatch.setattr(pr, "GRID_PLACES", 500)
    rng = random.Random(len(letters))
    texts = [_text(rng, rng.choice([0, 1, 5, 6, 7, 40, 200, 600]), letters) for _ in range(60)]
    texts += [texts[5]] * 3 + [list("abcdefghijklmnopqrstuvwxyz" * 12), ["z"] * 400]
    numbers = np.array([ord(w) - 97 for t in texts for w in t], np.int64)
    runs = pr.find_runs(numbers, np.array([len(t) for t in texts], np.int64))
    assert runs.tolist() == [[d, *r] for d, t in enumerate(texts) for r in _brute(t)]


def test_suffix_index_matches_comparison():
    rng = np.random.default_rng(0)
    row = np.append(np.tile(rng.integers(0, 2, 70), 12), [5])
    index, places = pr.SuffixIndex(row), np.flatnonzero(np.isin(np.arange(len(row)) % pr.CYCLE, pr.COVER))
    i, j = rng.choice(places, 500), rng.choice(places, 500)
    i, j = i[i != j], j[i != j]
    assert index.common(i, j).tolist() == pr.alike(np.append(row, [6] * len(row)), np.minimum(i, j), np.maximum(i, j), len(row)).tolist()


def test_documents(spark):
    # Odd rows: null, blank, repeated, other white space, and words that differ by case only.
    rows = [(1, "so it goes " * 5 + "on", 7), (2, None, 1), (3, " \t\n ", 1), (4, "no\x0bno\tno no\r\nno  no", 1),
            (4, "no\x0bno\tno no\r\nno  no", 1), (None, "No no no no no no", 1), (5, "a b " * 3, 1), (6, "x y " * 9000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs long").repartition(3)
    found = pr.periodic_runs(df)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    assert got == sorted([(1, [(0, 15, 3)], "so it goes on"), (2, [], ""), (3, [], ""), (4, [(0, 6, 1)], "no"), (4, [(0, 6, 1)], "no"),
                          (None, [], "No no no no no no"), (5, [], "a b a b a b"), (6, [(0, 18000, 2)], "x y")], key=str)
    report = {r.doc_id: r for r in pr.run_summary(found).collect()}
    assert tuple(report[1])[1:6] == (1, 0, 15, 3, 5000)
    assert tuple(report[2])[1:6] == (0, None, None, None, None)
    assert report[1].runs_sha256 == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert report[2].runs_sha256 == report[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_longest_run_of_several(spark):
    text = "a a a a a a b c b c b c b c b c d e f d e f d e f d e"
    df = spark.createDataFrame([(1, f"{text} z {text} f")], "doc_id long, text string")
    row = pr.run_summary(pr.periodic_runs(df)).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (5, 44, 12, 3, 4000)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pr.run_summary(pr.periodic_runs(df)).count() == 0
