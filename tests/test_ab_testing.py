"""A/B decisions, cohorts and resampling against reference SQL and hand-worked cases."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from oracle import assert_matches
from subsight.functions import columns as C
from subsight.operators import experiments as ex
from subsight.plans import ab_testing as ab
from subsight.plans import bases, load_sql

PKG = "subsight.plans.ab_testing"

CASES = [
    (ab.trial_length_ab_decision, "trial_length_decision"),
    (ab.price_tier_ab_decision, "price_tier_decision"),
    (ab.ab_cohorts, "cohorts"),
    (ab.sample_arm_rows, "sample_arm"),
    (ab.trial_length_resampled_trials, "resampled_trials"),
    (ab.resampled_trials_report, "trial_report"),
    (ab.trial_refund_revenue_sizes, "outcome_sizes"),
    (ab.ab_conversion_by_signup_month, "conversion_by_month"),
    (ab.conversion_by_plan_channel, "conversion_by_plan_channel"),
    (ab.experiment_arm_balance, "arm_balance"),
]


def test_experiment_base_matches_sql(spark, odd_dir):
    assert_matches(bases.load_experiment_base(spark, odd_dir),
                   load_sql("subsight.plans.bases", "experiment_base"), odd_dir)


def test_rate_rounding_half_up(spark):
    df = spark.createDataFrame([(3, 40), (1, 40), (0, 0)], "c long, n long")
    got = [r[0] for r in df.select(C.rounded_rate("c", "n")).collect()]
    assert got == [0.08, 0.03, None]


def test_z_and_sample_size(spark):
    df = spark.createDataFrame([(0.4, 0.6, 50), (0.6, 0.4, 50), (0.5, 0.5, 10)],
                               "p_a double, p_b double, n_b long")
    rows = df.select(C.one_sample_z("p_a", "p_b", "n_b").alias("z"),
                     C.sample_size("p_a", "p_b").alias("s")).collect()
    assert rows[0].z == pytest.approx(2.886751, abs=1e-6)
    # With the rounded quantiles 1.959964 and 0.841621.
    assert rows[0].s == pytest.approx(96.923628, abs=1e-5)
    assert rows[1].z == pytest.approx(-2.886751, abs=1e-6)
    assert rows[2].s is None


def test_negative_z_does_not_reject(spark):
    # Arm B worse than arm A: a one-sided test never rejects.
    rows = [Row(subid=i, num_trial_days=14, plan_type="base_uae_14_day_trial", retarget_TF=True,
                revenue_cat=">0", trial_completed_TF=i < 30) for i in range(50)]
    rows += [Row(subid=100 + i, num_trial_days=0, plan_type="low_uae_no_trial", retarget_TF=None,
                 revenue_cat=">0" if i < 10 else "<=0", trial_completed_TF=None) for i in range(50)]
    base = spark.createDataFrame(rows)
    out = ex.decision(base, ex.trial_length_experiment()).first()
    assert (out.n_a, out.conv_a, out.n_b, out.conv_b) == (50, 30, 50, 10)
    assert out.z < 0 and out.reject is False


def test_uniform_draw_known_value(spark):
    u = spark.range(1, 2).select(C.uniform_draw("split", "id")).first()[0]
    assert u == pytest.approx(0.791880, abs=1e-6)


def test_sample_does_not_depend_on_partitioning(spark):
    cohort = spark.range(0, 500).select(F.col("id").alias("subid"), (F.col("id") % 2).cast("int").alias("converted"))
    a = [r.subid for r in ex.sample_arm(cohort, 33, "trial1").collect()]
    b = [r.subid for r in ex.sample_arm(cohort.repartition(7), 33, "trial1").collect()]
    assert a == b and len(a) == 33


def test_small_arm_returned_whole(spark):
    arm_b = spark.createDataFrame([(1, 1), (2, 0)], "subid long, converted int")
    arm_a = spark.createDataFrame([(10, 1), (11, 0)], "subid long, converted int")
    out = ex.resampled_trials(arm_a, arm_b, trials=3, n=33).orderBy("trial").collect()
    assert [r.n_b for r in out] == [2, 2, 2]
