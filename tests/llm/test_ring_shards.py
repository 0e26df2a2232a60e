"""Shards: balance, gapless slots, and few moves when shards are added."""

from collections import Counter

from pyspark.sql import functions as F

from subsight.llm.ring_shards import assign_shards, fill_arcs, ring_owners


def test_balanced_and_gapless(spark):
    rows = [(i, "x") for i in range(1003)] + [(5, "x"), (5, "x"), (None, "y"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, shard string")
    for slack in (0.0, 0.2):
        got = assign_shards(df, "doc_id", 8, slack=slack).collect()
        assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
        sizes = Counter(r.shard for r in got)
        assert max(sizes.values()) <= -(-len(rows) * (1 + slack) // 8)
        if not slack:
            assert max(sizes.values()) - min(sizes.values()) <= 1
        for s, n in sizes.items():
            assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    assert assign_shards(df.limit(0), "doc_id", 8).count() == 0


def test_any_column_name_and_a_very_frequent_id(spark):
    names = ["arc", "rank", "place", "row", "order", "n", "before", "part"]
    df = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), *[F.col("id").alias(c) for c in names])
    got = assign_shards(df, "doc_id", 4)
    assert got.columns == [*df.columns, "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in got.collect()) == [(s, i) for s in range(4) for i in range(750)]
    assert got.select("arc").distinct().count() == 3000


def test_most_ids_stay_when_a_shard_is_added(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"))
    before = assign_shards(df, "doc_id", 8, slack=0.25).select("doc_id", F.col("shard").alias("old"))
    moved = before.join(assign_shards(df, "doc_id", 9, slack=0.25), "doc_id").where("old <> shard").count()
    assert moved < 0.35 * 20_000  # a fresh deal would move 8 of 9 ids


def test_ranges_cover_all_ranks():
    owners = [s for _, s in ring_owners(4, 8)]
    counts = [7 * i % 11 for i in range(len(owners))]
    total = sum(counts)
    ranges = fill_arcs(counts, owners, [total // 4 + (s < total % 4) for s in range(4)])
    for arc, n in enumerate(counts):
        ranks = [x for r in ranges if r["arc"] == arc for x in range(r["first_rank"], r["last_rank"] + 1)]
        assert sorted(ranks) == list(range(n))
