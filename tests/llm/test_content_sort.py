"""Exact copies against a plain dictionary, with odd rows and a very frequent text."""

import hashlib

from subsight.llm.content_sort import drop_copies, mark_copies


def _rows():
    rows = [(i, "the same words" if i % 3 == 0 else f"text {i % 50}", f"s{i}") for i in range(900)]
    return rows + [(1000, None, "a"), (1001, "", "b"), (1002, "x" * 300_000, None), (1003, "x" * 300_000, "c"),
                   (None, "text 1", "d"), (1004, "ünï", "e"), (1004, "ünï", "e"), (1005, " ", "f")]


def test_groups_match_a_dictionary(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = _rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(6)
    for keep, best in (("largest", max), ("smallest", min)):
        got = mark_copies(df, keep=keep).collect()
        groups = {}
        for i, t, _ in rows:
            groups.setdefault(t or "", []).append(i)
        assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
        by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
        for r in got:
            ids = by_sha[r.text_sha256]
            assert r.doc_id in ids and r.group_size == len(ids)
            assert r.keep_id == best(i for i in ids if i is not None)
            assert not r.kept or r.doc_id == r.keep_id
    kept = drop_copies(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(i for i in g if i is not None) for g in groups.values())
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_text_ids(spark):
    df = spark.createDataFrame([(f"id{i % 7}{i}", "same") for i in range(60)] + [(None, "same"), (None, "alone")],
                               "doc_id string, text string").repartition(4)
    for keep, best in (("smallest", min), ("largest", max)):
        kept = sorted((r.doc_id for r in drop_copies(df, keep=keep).collect()), key=str)
        assert kept == [None, best(f"id{i % 7}{i}" for i in range(60))]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(df).count() == 0 and drop_copies(df).count() == 0
