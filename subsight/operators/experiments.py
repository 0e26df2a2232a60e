"""A/B conversion experiments on the experiment base.

Two experiments are defined on the base: trial length (14-day trial versus no
trial) and price tier (base versus high price). Each is a pair of row
predicates plus a conversion rule; the statistics are one conditional
aggregation per experiment followed by a projection, so the whole decision is
a single lazy plan from the raw tables to one result row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.columns import (Z_ALPHA, is_true, one_sample_z, rounded_rate,
                                        sample_size, uniform_draw, year_month)


def _positive_revenue() -> Column:
    return F.coalesce(F.col("revenue_cat") == F.lit(">0"), F.lit(False))


def _paid_after_trial() -> Column:
    return _positive_revenue() & is_true("trial_completed_TF")


@dataclass(frozen=True)
class Experiment:
    """Two arms and how a row of each arm converts."""
    name: str
    arm_a: Column
    arm_b: Column
    converts_a: Column
    converts_b: Column


def trial_length_experiment() -> Experiment:
    """14-day trial (base UAE plan, retargeted) against no trial at all."""
    return Experiment(
        name="trial_length",
        arm_a=(is_true(F.col("num_trial_days") == 14)
               & is_true(F.col("plan_type") == "base_uae_14_day_trial")
               & is_true("retarget_TF")),
        arm_b=is_true(F.col("num_trial_days") == 0),
        converts_a=_paid_after_trial(),
        converts_b=_positive_revenue(),
    )


def price_tier_experiment() -> Experiment:
    """Base price against high price, both 14-day trials, not retargeted."""
    not_retargeted = is_true(F.col("retarget_TF") == F.lit(False))
    return Experiment(
        name="price_tier",
        arm_a=is_true(F.col("plan_type") == "base_uae_14_day_trial") & not_retargeted,
        arm_b=is_true(F.col("plan_type") == "high_uae_14_day_trial") & not_retargeted,
        converts_a=_paid_after_trial(),
        converts_b=_paid_after_trial(),
    )


EXPERIMENTS = (trial_length_experiment, price_tier_experiment)


def tag_arms(base: DataFrame, experiment: Experiment, keep=()) -> DataFrame:
    """Rows of ``base`` inside an arm: (experiment, arm, subid, converted, *keep)."""
    arm = F.when(experiment.arm_a, F.lit("A")).when(experiment.arm_b, F.lit("B"))
    converted = F.when(
        arm == "A", experiment.converts_a.cast("int")).otherwise(experiment.converts_b.cast("int"))
    return (base.select(F.lit(experiment.name).alias("experiment"), arm.alias("arm"),
                        "subid", converted.alias("converted"), *keep)
            .where(F.col("arm").isNotNull()))


def ab_cohorts(base: DataFrame, experiments=None, keep=()) -> DataFrame:
    """Every base row once per experiment whose arm it falls in, with the columns of ``keep``."""
    exps = [e() for e in (experiments or EXPERIMENTS)]
    # One scan of the base: each row carries an array of (experiment, arm,
    # converted) tags and is exploded once, instead of one scan per experiment.
    tags = []
    for e in exps:
        arm = F.when(e.arm_a, F.lit("A")).when(e.arm_b, F.lit("B"))
        converted = F.when(arm == "A", e.converts_a.cast("int")).otherwise(e.converts_b.cast("int"))
        tags.append(F.struct(F.lit(e.name).alias("experiment"), arm.alias("arm"),
                             converted.alias("converted")))
    exploded = base.select("subid", *keep, F.explode(F.array(*tags)).alias("t"))
    return (exploded.where(F.col("t.arm").isNotNull())
            .select("t.experiment", "t.arm", "subid", "t.converted", *keep))


def decision(base: DataFrame, experiment: Experiment, z_alpha: float = Z_ALPHA) -> DataFrame:
    """One row: arm sizes, conversions, rounded rates, z, decision and sample size.

    Rates are rounded half up to two decimals before the statistics. z treats
    arm A's rate as known (one-sample), and only a large positive z rejects.
    Any division by zero gives NULL, and then the decision is NULL too.
    """
    a, b = experiment.arm_a, experiment.arm_b
    stats = base.agg(
        F.count_if(a).alias("n_a"),
        F.count_if(a & experiment.converts_a).alias("conv_a"),
        F.count_if(~a & b).alias("n_b"),
        F.count_if(~a & b & experiment.converts_b).alias("conv_b"))
    with_p = stats.select("n_a", "conv_a", rounded_rate("conv_a", "n_a").alias("p_a"),
                          "n_b", "conv_b", rounded_rate("conv_b", "n_b").alias("p_b"))
    z = one_sample_z("p_a", "p_b", "n_b")
    return with_p.select(
        "n_a", "conv_a", "p_a", "n_b", "conv_b", "p_b", z.alias("z"),
        F.lit(z_alpha).alias("z_alpha"), (z > F.lit(z_alpha)).alias("reject"),
        sample_size("p_a", "p_b", z_alpha=z_alpha).alias("sample_size"))


def sample_arm(cohort: DataFrame, n: int, salt) -> DataFrame:
    """Exactly ``n`` rows (all when fewer) with the smallest u(salt, subid), ties by subid.

    A top-n on a key-derived draw: independent of partitioning, and planned as
    a distributed take-ordered rather than a global sort.
    """
    drawn = cohort.select("subid", uniform_draw(salt, "subid").alias("u"), "converted")
    return drawn.orderBy("u", "subid").limit(n)


def resampled_trials(arm_a: DataFrame, arm_b: DataFrame, trials: int = 10, n: int = 33,
                     salt_prefix: str = "trial", z_alpha: float = Z_ALPHA) -> DataFrame:
    """Arm A whole against ``trials`` fresh ``n``-row samples of arm B.

    Arm B rows are replicated once per trial (``trials`` is a parameter, not
    data-sized) and the n smallest draws per trial are kept with a
    row_number filter, which Spark turns into a per-partition group limit
    before the shuffle. Arm A is summarised once as a scalar subquery.
    """
    a_stats = arm_a.agg(rounded_rate(F.sum("converted"), F.count(F.lit(1))).alias("p_a"))
    p_a = a_stats.scalar()
    t = F.explode(F.sequence(F.lit(1), F.lit(trials))).alias("trial")
    replicated = arm_b.select("subid", "converted", t)
    salt = F.concat(F.lit(salt_prefix), F.col("trial").cast("string"))
    drawn = replicated.withColumn("u", uniform_draw(salt, "subid"))
    from pyspark.sql import Window
    rank = F.row_number().over(Window.partitionBy("trial").orderBy("u", "subid"))
    picked = drawn.withColumn("rk", rank).where(F.col("rk") <= n)
    per_trial = picked.groupBy("trial").agg(
        F.count(F.lit(1)).alias("n_b"), F.sum("converted").cast("bigint").alias("conv_b"))
    # Trials with an empty arm B still get a row.
    all_trials = arm_b.sparkSession.range(1, trials + 1).select(F.col("id").cast("int").alias("trial"))
    per_trial = all_trials.join(per_trial, "trial", "left").select(
        "trial", F.coalesce("n_b", F.lit(0)).alias("n_b"),
        F.coalesce("conv_b", F.lit(0)).cast("bigint").alias("conv_b"))
    with_p = per_trial.withColumn("p_b", rounded_rate("conv_b", "n_b")).withColumn("p_a", p_a)
    z = F.round(one_sample_z("p_a", "p_b", "n_b"), 2)
    return with_p.select(F.col("trial").cast("int"), "n_b", "conv_b", "p_b", z.alias("z"),
                         (z > F.lit(z_alpha)).alias("reject"))


def trials_report(trials_df: DataFrame, trials: int = 10) -> DataFrame:
    """Metric-by-trial report: rows p_b, z and reject; columns t1..tN as double."""
    long = trials_df.select(
        "trial",
        F.explode(F.array(
            F.struct(F.lit("p_b").alias("metric"), F.col("p_b").cast("double").alias("value")),
            F.struct(F.lit("z").alias("metric"), F.col("z").cast("double").alias("value")),
            F.struct(F.lit("reject").alias("metric"), F.col("reject").cast("double").alias("value")),
        )).alias("m")).select("trial", "m.metric", "m.value")
    ids = list(range(1, trials + 1))
    wide = long.groupBy("metric").pivot("trial", ids).agg(F.first("value"))
    return wide.select("metric", *[F.col(str(i)).cast("double").alias(f"t{i}") for i in ids])


def outcome_sizes(base: DataFrame,
                  keys=("trial_completed_TF", "refund_after_trial_TF", "revenue_cat")) -> DataFrame:
    """Rows per combination of ``keys``; combinations with a null key are left out."""
    keys = list(keys)
    return base.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def conversion_by_plan_channel(joined: DataFrame) -> DataFrame:
    """Conversion per (plan_type, attribution_technical), nulls as their own group.

    A row converts on positive revenue, and trial plans also need a completed
    trial.
    """
    needs_trial = F.coalesce(F.col("num_trial_days") > 0, F.lit(False))
    converts = _positive_revenue() & (~needs_trial | is_true("trial_completed_TF"))
    agg = joined.groupBy("plan_type", "attribution_technical").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if(converts).alias("conversions"))
    return agg.withColumn("rate", F.col("conversions") / F.col("subscribers"))


def conversion_by_month(base: DataFrame, experiment: Experiment) -> DataFrame:
    """Per sign-up month ('YYYY-MM') and arm: rows, conversions, unrounded rate."""
    tagged = tag_arms(base, experiment, keep=[year_month("account_creation_date").alias("month")])
    agg = tagged.groupBy("month", "arm").agg(
        F.count(F.lit(1)).alias("n"), F.sum("converted").cast("bigint").alias("conversions"))
    return agg.withColumn("rate", F.col("conversions") / F.col("n"))


COVARIATES = ("age", "weekly_consumption_hour", "num_weekly_services_utilized", "num_ideal_streaming_services",
              "male_TF", "retarget_TF")


def arm_balance(base: DataFrame, covariates=COVARIATES) -> DataFrame:
    """Size, mean and standardised difference of the arms per experiment and covariate.

    Flags count as 0 and 1, and missing values are left out. The difference is in units of the
    arms' pooled standard deviation, and null where that is zero or unknown.
    """
    numbers = [F.col(c).cast("double").alias(c) for c in covariates]
    long = ab_cohorts(base, keep=covariates).select("experiment", "arm", *numbers).unpivot(
        ["experiment", "arm"], list(covariates), "covariate", "value")
    a, b = (F.when(F.col("arm") == arm, F.col("value")) for arm in "AB")
    stats = long.groupBy("experiment", "covariate").agg(
        F.count(a).alias("n_a"), F.count(b).alias("n_b"), F.avg(a).alias("mean_a"), F.avg(b).alias("mean_b"),
        F.sqrt((F.var_samp(a) + F.var_samp(b)) / 2).alias("spread"))
    difference = (F.col("mean_b") - F.col("mean_a")) / F.nullif("spread", F.lit(0.0))
    return stats.select("experiment", "covariate", "n_a", "n_b", "mean_a", "mean_b", difference.alias("std_diff"))
