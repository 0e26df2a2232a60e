"""Churn labels, splits and feature matrices."""

import pytest
from pyspark.sql import functions as F
from subsight.functions.columns import churn_label
from subsight.operators import features as fx
from subsight.plans import bases, churn

PKG = "subsight.plans.churn"
CASES = [(churn.churn_labels, "churn_labels"), (churn.train_test_assignment, "split_assignment"),
         (churn.rep_churn_summary, "rep_churn"), (churn.trial_usage_churn, "trial_usage_churn"),
         (churn.churn_class_balance, "class_balance"), (churn.churn_outcome_sizes, "outcome_sizes")]


def test_churn_label_cases(spark):
    rows = [(False, False, ">0"), (True, True, "<=0"), (True, False, "<=0"), (True, True, ">0"),
            (None, False, "<=0"), (True, None, "<=0")]
    df = spark.createDataFrame(rows, "trial_completed_TF boolean, refund_after_trial_TF boolean, revenue_cat string")
    assert [r[0] for r in df.select(churn_label()).collect()] == [1, 1, 1, 0, 0, 0]


def test_sparse_limit_is_exclusive(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, 1), (3, 5, 1)], "subid long, a long, b long")
    got = {r.column_name: (r.null_count, r.dropped) for r in fx.sparse_screen(df, 1).collect()}
    assert got == {"subid": (0, False), "a": (2, True), "b": (1, False)}


def test_feature_matrices(spark, odd_dir):
    base = bases.load_modelling_base(spark, odd_dir)
    levels = fx.category_levels(base, fx.SEGMENT_CATEGORIES)
    ind = fx.indicators_long(base, levels, fx.SEGMENT_CATEGORIES)
    per = ind.groupBy("subid", "column_name").agg(F.sum("indicator").alias("s"))
    assert per.where(F.col("s") != 1).count() == 0
    n = base.count()
    assert ind.count() == n * levels.count()
    kept, spec = fx.churn_features(base)
    assert "subid" not in spec.names and "row_seq" not in spec.names
    assert not any(n_.startswith(("revenue_cat", "paid_TF", "trial_completed_TF")) for n_ in spec.names)
    assert any(n_.endswith("_avg") for n_ in spec.names)
    long = spec.long(kept)
    assert long.count() == n * len(spec.names)
    assert long.where(F.col("value").isNull()).count() == 0
    kept_s, spec_s = fx.segmentation_features(base)
    assert not any("avg" in n_ for n_ in spec_s.names)
    assert "intended_use_0" in spec_s.names or base.where(F.col("intended_use").isNull()).count() == 0
    # Vectors and the long form agree, and a level that was not learned encodes as zeros.
    values = {(r.subid, r.feature): r.value for r in long.collect()}
    for r in spec.vector(kept).collect():
        assert [values[r.subid, n_] for n_ in spec.names] == r.features.toArray().tolist()
    unseen = spec.vector(kept.limit(1).withColumn("plan_type", F.lit("a new plan"))).first().features.toArray()
    assert not any(v for n_, v in zip(spec.names, unseen) if n_.startswith("plan_type_"))


def test_ten_thousand_category_levels(spark):
    columns = ["plan_type", "op_sys", "start_month", "end_month", "intended_use"]
    df = spark.range(2000).select(F.col("id").alias("subid"), F.lit(1.5).alias("usage"), *[
        F.concat(F.lit(c[:2]), "id").alias(c) for c in columns])
    levels = fx.category_levels(df, columns)
    total = fx.indicators_long(df, levels, columns).agg(F.count("*"), F.sum("indicator")).first()
    assert tuple(total) == (2000 * 10_000, 10_000)
    spec = fx.FeatureSpec(df, columns)
    assert len(spec.names) == 10_001
    row = spec.vector(df.where("subid = 7")).first()
    on = {spec.names[i]: v for i, v in zip(row.features.indices, row.features.values)}
    assert on == {"usage": 1.5, **{f"{c}_{c[:2]}7": 1.0 for c in columns}}
    assert spec.long(df).where("value <> 0").count() == 2000 * 6
