"""Mixing: totals reach their targets, and rates stay within their bounds."""

import os

import pytest
from pyspark.sql import functions as F

from subsight.llm import soft_mixing as sm


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_expected_tokens_match_targets(tables):
    docs, labels = tables
    targets = {"clean": 0.9, "low_quality": 0.08, "toxic": 0.02}
    rates = sm.mixing_rates(docs, labels, targets).collect()
    assert len(rates) == docs.count() and min(r.rate for r in rates) >= 0
    totals = [sum(r.tokens * r.rate * r.chances[i] for r in rates) for i in range(3)]
    for total, share in zip(totals, targets.values()):
        assert abs(total / sum(totals) - share) < 0.002


def test_kept_documents_have_the_target_mixture(tables):
    docs, labels = tables
    domains = sm.domain_of(labels)
    # A fifth of the labels is hidden from the classifier.
    hidden = F.pmod(F.xxhash64(F.lit("hidden"), "doc_id"), F.lit(5)) == 0
    rates = sm.mixing_rates(docs, labels.where(~hidden), most=1.0)
    assert rates.agg(F.max("rate")).first()[0] <= 1
    known = rates.select("row.doc_id", "tokens", "rate").join(domains, "doc_id").withColumn("hidden", hidden).collect()
    kept = sm.thin_to_targets(docs, labels.where(~hidden))
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    for part in (True, False):
        expected = [sum(r.tokens * r.rate for r in known if r.label == i and r.hidden == part) for i in range(3)]
        for total, share in zip(expected, sm.TARGETS.values()):
            # On hidden labels the classifier errs, and a few long documents weigh much.
            assert abs(total / sum(expected) - share) < (0.03 if part else 0.005), (part, expected)
    clean = [r for r in known if r.label == 0]
    assert sum(r.doc_id in ids for r in clean) > 0.98 * len(clean)


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_corpus_without_clean_text(spark):
    docs = spark.createDataFrame([(i, f"word {i} again") for i in range(50)], "doc_id long, text string")
    toxic, low = (_labels(spark, [(i, 0, t) for i in range(50)]) for t in (1, 0))
    assert sm.thin_to_targets(docs, toxic).count() == 0  # nothing of it is wanted
    assert sm.thin_to_targets(docs, low).count() == 50  # the only domain that is wanted and there


def test_wanted_tokens():
    assert sm.wanted_tokens([90, 5, 5], [0.9, 0.1, 0], 1.0) == pytest.approx([90, 10, 0])
    assert sm.wanted_tokens([10, 100, 5], [0.0, 0.5, 0.5], 2.0) == pytest.approx([0, 200, 200])
    assert sm.wanted_tokens([0, 100, 5], [0.97, 0.03, 0], 1.0) == pytest.approx([0, 100, 0])
    assert sm.wanted_tokens([0, 0, 5], [0.97, 0.03, 0], 1.0) == sm.wanted_tokens([0, 0, 0], [1, 0, 0], 1.0) == [0, 0, 0]


def test_odd_tables(spark):
    # Extra columns have the names of columns that the work adds on its way.
    rows = [(1, None, "x"), (2, "", "y"), (2, "", "y"), (None, "a b", None), (3, "word " * 100_000, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, label string").withColumns(
        {c: F.col("label") for c in ("features", "_features", "tokens", "chances", "rate", "row", "words")})
    none, one = _labels(spark, []), _labels(spark, [(3, 1, 0), (3, None, None)])
    two = _labels(spark, [(3, 1, 0), (2, 0, 0)])
    for labels in (none, one, two):
        got = sm.mixing_rates(df, labels).collect()
        assert len(got) == 5 and sorted(r.tokens for r in got) == [0, 0, 0, 2, 100_000]
    assert sm.thin_to_targets(df, two).columns == df.columns
    assert sm.thin_to_targets(df.limit(0), one).count() == 0
