"""A/B decisions, cohorts and resampling, from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.operators import experiments as ex
from subsight.operators.records import first_service_record, join_subscribers
from subsight.functions.columns import revenue_category
from subsight.plans.bases import load_experiment_base
from subsight.sources import tables


def trial_length_ab_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does dropping the free trial change conversion? One test-result row."""
    return ex.decision(load_experiment_base(spark, base_dir), ex.trial_length_experiment())


def price_tier_ab_decision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the high price tier change conversion? One test-result row."""
    return ex.decision(load_experiment_base(spark, base_dir), ex.price_tier_experiment())


def ab_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(experiment, arm, subid, converted) for every base row inside an arm."""
    return ex.ab_cohorts(load_experiment_base(spark, base_dir))


def _trial_arms(spark, base_dir):
    tagged = ex.tag_arms(load_experiment_base(spark, base_dir), ex.trial_length_experiment())
    return tagged.where(F.col("arm") == "A"), tagged.where(F.col("arm") == "B")


def sample_arm_rows(spark: SparkSession, base_dir: str, n: int = 33, salt: str = "trial1") -> DataFrame:
    """A reproducible exact-size sample of the no-trial arm."""
    _, arm_b = _trial_arms(spark, base_dir)
    return ex.sample_arm(arm_b, n, salt)


def trial_length_resampled_trials(spark: SparkSession, base_dir: str,
                                  trials: int = 10, n: int = 33) -> DataFrame:
    """The trial-length test repeated against fresh samples of the no-trial arm."""
    arm_a, arm_b = _trial_arms(spark, base_dir)
    return ex.resampled_trials(arm_a, arm_b, trials=trials, n=n)


def resampled_trials_report(spark: SparkSession, base_dir: str, trials: int = 10) -> DataFrame:
    """Resampled trial results reshaped to metric rows by trial columns."""
    return ex.trials_report(trial_length_resampled_trials(spark, base_dir, trials=trials),
                            trials=trials)


def trial_refund_revenue_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-tab of trial completion, refund and revenue class on the experiment base."""
    return ex.outcome_sizes(load_experiment_base(spark, base_dir))


def conversion_by_plan_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversion rate of every plan and acquisition channel, all plans."""
    subs = tables.subscribers(spark, base_dir).select(
        "subid", "plan_type", "attribution_technical", "revenue_net")
    first = first_service_record(tables.service_records(spark, base_dir)).select(
        "subid", "num_trial_days", "trial_completed_TF")
    joined = join_subscribers(subs, first).withColumn(
        "revenue_cat", revenue_category("revenue_net"))
    return ex.conversion_by_plan_channel(joined)


def ab_conversion_by_signup_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial-length conversion per sign-up month and arm, to check stability over time."""
    return ex.conversion_by_month(load_experiment_base(spark, base_dir),
                                  ex.trial_length_experiment())


def experiment_arm_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do the arms of each experiment hold comparable subscribers?"""
    return ex.arm_balance(load_experiment_base(spark, base_dir))
