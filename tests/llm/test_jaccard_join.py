"""Similar documents against comparing every pair, with odd texts and a large group."""

import random
import re

import pytest

from subsight.llm import jaccard_join as jj
from subsight.llm.components import connected_components


def _brute(rows, n, percent):
    sets = {}
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                links[a], links[b] = links[a] + 1, links[b] + 1
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {(i, len(sets[i]), top(i), links[i]) for i in ids}


def _rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    passage = rng.choices(words, k=40)
    rows = []
    for _ in range(12):
        first = rng.choices(words, k=rng.randint(5, 160)) + passage
        for _ in range(25):
            text = list(first)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text))
    rows += rows[:40] + [None, "", " \t\n", "One two", "one  TWO", "one two three", "x" * 200_000, "É é", "é é", "w1 " * 50_000]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("n, percent, block", [(4, 85, 512), (5, 80, 7)])
def test_matches_comparing_all_pairs(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(jj, "BLOCK_DOCS", block)
    rows = _rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS component_id").repartition(4)
    assert {tuple(r) for r in jj.similar_groups(df, n=n, percent=percent).collect()} == _brute(rows, n, percent)


def test_large_groups_are_split_into_regions(spark, monkeypatch):
    monkeypatch.setattr(jj, "BLOCK_DOCS", 60)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    # Ten families of near copies share a long passage, so bands put them all into one group.
    passage, rows = rng.choices(words, k=120), []
    for _ in range(10):
        own = rng.choices(words, k=100)
        for _ in range(50):
            text = passage + own
            for _ in range(rng.randint(0, 5)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    group = df.selectExpr("doc_id AS id", "'g' AS component", "1L AS copies")
    regions = jj.split_regions(df.selectExpr("doc_id AS id", "text"), group, 5, 80).collect()
    assert len({r.region for r in regions}) >= 10 and max(r.docs for r in regions) < 100  # a family stays whole
    assert len(regions) < 1.5 * len(rows)  # few documents are copied, and none goes to every region
    assert {r.id for r in regions} == {i for i, _ in rows}
    assert {tuple(r) for r in jj.similar_groups(df).collect()} == _brute(rows, 5, 80)


def test_empty_table_and_missing_ids(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, jj.similar_groups(df).collect()), key=str) == [(3, 2, 3, 1), (3, 2, 3, 1), (None, 2, None, 0)]
    assert jj.similar_groups(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5), (9, 8), (8, 9)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 300)}, 8: 8, 9: 8}
