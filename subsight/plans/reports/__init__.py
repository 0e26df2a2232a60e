"""Descriptive reports over the raw tables and the engagement profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.functions.columns import year_month
from subsight.operators import engagement as eng
from subsight.operators import profiling
from subsight.operators.records import first_service_record
from subsight.plans.bases import load_modelling_base
from subsight.session import save_table
from subsight.sources import tables

INPUT_TABLES = ("subscribers", "service_records", "engagement", "ad_spend")


def engagement_profile_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the long engagement profile, write it clustered by subid and return it."""
    profile = eng.profile_long(tables.engagement(spark, base_dir))
    return save_table(profile.sortWithinPartitions("subid", "period"), "engagement_profile", out_dir)


def engagement_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long engagement profile as a lazy plan."""
    return eng.profile_long(tables.engagement(spark, base_dir))


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of each input table."""
    return profiling.union_all(
        profiling.table_shape(tables.read_table(spark, base_dir, t), t) for t in INPUT_TABLES)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values in every column of every input table."""
    return profiling.union_all(
        profiling.null_counts(tables.read_table(spark, base_dir, t), t) for t in INPUT_TABLES)


def plan_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers per plan type, most frequent first."""
    return profiling.value_counts(tables.subscribers(spark, base_dir), "plan_type",
                                  "subscriber_count")


def preview_subscribers(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` subscribers by key (a distributed top-n, not a sort)."""
    return tables.subscribers(spark, base_dir).orderBy("subid").limit(n)


def first_service_record_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each subscriber's first delivered service record."""
    return first_service_record(tables.service_records(spark, base_dir))


def engagement_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every engagement row with its subscriber's totals and means.

    The totals are written and read back before the join, so both join sides are plain shuffles
    and adaptive execution can split the partition of a very busy subscriber.
    """
    e = tables.engagement(spark, base_dir)
    return eng.with_totals(e, save_table(eng.subscriber_totals(e), "engagement_totals"))


def engagement_first_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last activity dates per subscriber, span and distinct dates."""
    return eng.first_last(tables.engagement(spark, base_dir))


def late_engagement_report(spark: SparkSession, base_dir: str, late_after_days: int = 2) -> DataFrame:
    """Per activity day: rows, rows that arrived late, and the largest delay."""
    e = tables.engagement(spark, base_dir)
    delay = F.date_diff(F.to_date("ingested_at"), F.col("date"))
    return e.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_after_days).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"))


def engagement_period_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment period: rows, distinct subscribers and mean daily usage."""
    e = eng.filled(tables.engagement(spark, base_dir))
    return e.groupBy("payment_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("subid").alias("subscribers"),
        F.avg("app_opens").alias("mean_app_opens"),
        F.avg("num_videos_completed").alias("mean_videos_completed"))


def revenue_by_plan_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net revenue and paying subscribers per plan type and sign-up month."""
    s = tables.subscribers(spark, base_dir)
    return s.groupBy("plan_type", year_month("account_creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.coalesce(F.col("paid_TF"), F.lit(False))).alias("paid"),
        F.sum("revenue_net").alias("revenue_net_sum"),
        F.count_if(F.col("revenue_net").isNull()).alias("revenue_missing"))


def cohort_retention_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sign-up cohort ('YYYY-MM') and payment period: subscribers reaching it.

    One aggregation per subscriber gives the cohort (from the first record)
    and the set of periods reached; periods per subscriber are bounded by
    their tenure, so the set stays small.
    """
    s = tables.service_records(spark, base_dir)
    per_sub = s.groupBy("subid").agg(
        F.min_by(F.col("account_creation_date"), F.col("row_seq")).alias("created"),
        F.collect_set("payment_period").alias("periods"))
    per_sub = per_sub.select(year_month("created").alias("cohort"), "periods")
    sizes = per_sub.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    reached = (per_sub.select("cohort", F.explode("periods").alias("payment_period"))
               .groupBy("cohort", "payment_period").agg(F.count(F.lit(1)).alias("subscribers")))
    # A missing sign-up date forms its own cohort, so join null-safely.
    sizes = sizes.withColumnRenamed("cohort", "size_cohort")
    out = reached.join(sizes, reached["cohort"].eqNullSafe(sizes["size_cohort"]), "inner")
    return out.select("cohort", "payment_period", "subscribers", "cohort_size",
                      (F.col("subscribers") / F.col("cohort_size")).alias("retention"))


def approx_daily_distinct_subscribers(spark: SparkSession, base_dir: str,
                                      lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct (and active) subscribers per day from mergeable HLL sketches.

    Sketches aggregate map-side and can be stored per day and merged for any
    longer range; small days are counted exactly by the sketch's list mode.
    """
    e = tables.engagement(spark, base_dir)
    active_id = F.when(F.coalesce(F.col("app_opens") != 0, F.lit(False)), F.col("subid"))
    agg = e.groupBy("date").agg(
        F.hll_sketch_agg("subid", lg_config_k).alias("s_all"),
        F.hll_sketch_agg(active_id, lg_config_k).alias("s_active"))
    return agg.select("date", F.hll_sketch_estimate("s_all").alias("subscribers_est"),
                      F.hll_sketch_estimate("s_active").alias("active_est"))


def approx_engagement_quantiles(spark: SparkSession, base_dir: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lifetime app opens per plan type."""
    base = load_modelling_base(spark, base_dir).select("plan_type", "appopen_count")
    agg = base.groupBy("plan_type").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.percentile_approx("appopen_count", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("plan_type", "subscribers",
                      F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"),
                      F.col("q")[2].cast("bigint").alias("p99"))


def subscriber_source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tables know each subscriber, and whether their sign-up dates agree.

    Every table is reduced to one row per subscriber before the joins, so a subscriber with very
    many engagement rows costs no more than any other.
    """
    subs = tables.subscribers(spark, base_dir).groupBy("subid").agg(
        F.min("account_creation_date").alias("created"), F.lit(True).alias("subscribed"))
    service = tables.service_records(spark, base_dir).groupBy("subid").agg(
        F.count_distinct("row_seq").alias("service_rows"),
        F.min_by("account_creation_date", "row_seq").alias("served"))
    engaged = tables.engagement(spark, base_dir).groupBy("subid").agg(F.count(F.lit(1)).alias("engagement_rows"))
    known = subs.join(service, "subid", "full").join(engaged, "subid", "full")
    return known.select(
        "subid", F.col("subscribed").isNotNull().alias("in_subscribers"),
        F.coalesce("service_rows", F.lit(0)).alias("service_rows"),
        F.coalesce("engagement_rows", F.lit(0)).alias("engagement_rows"),
        (F.col("subscribed").isNotNull() & F.col("service_rows").isNotNull()
         & F.col("engagement_rows").isNotNull()).alias("in_modelling_base"),
        (F.col("created") == F.col("served")).alias("creation_date_agrees"))


def subscription_survival_curve(spark: SparkSession, base_dir: str, observed_until: str = "2024-07-31") -> DataFrame:
    """Kaplan-Meier estimate per plan: the share still subscribed after each day with a cancellation."""
    days = F.floor("creation_until_cancel_days")
    so_far = F.datediff(F.lit(observed_until).cast("date"), F.to_date("account_creation_date"))
    times = tables.subscribers(spark, base_dir).select(
        "plan_type", F.coalesce(days, so_far).cast("bigint").alias("day"), days.isNotNull().alias("ended"))
    # From here on there is one row per plan and day.
    daily = times.where("day >= 0").groupBy("plan_type", "day").agg(
        F.count(F.lit(1)).alias("leaving"), F.count_if("ended").alias("cancelled"))
    plan = Window.partitionBy("plan_type")
    at_risk = daily.withColumn("at_risk", F.sum("leaving").over(plan.orderBy(F.desc("day")))).where("cancelled > 0")
    survival = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(plan.orderBy("day"))
    return at_risk.select("plan_type", "day", "at_risk", "cancelled", survival.alias("survival"))
