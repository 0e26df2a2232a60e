"""Churn forecasts on the day a trial ends, from what is known by then."""

from __future__ import annotations

import datetime

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.columns import churn_label, revenue_category
from subsight.operators.features import FeatureSpec
from subsight.operators.records import first_service_record, join_subscribers
from subsight.session import save_table
from subsight.sources import tables
from subsight.sources.schemas import MEASURE_PREFIX, MEASURES

KNOWN_AT_SIGN_UP = ("subid", "trial_end_date", "plan_type", "attribution_technical", "retarget_TF")
CATEGORIES = ("plan_type", "attribution_technical")
FORECAST_FROM = datetime.datetime(2024, 1, 1)


def trial_end_features(subscribers: DataFrame, engagement: DataFrame, service_records: DataFrame) -> DataFrame:
    """Each trial subscriber's usage as it had arrived when the trial ended, and whether they churned later.

    An engagement row counts by its time of arrival, not its activity day, so a table built on that
    day would have held the same values. Rows that arrive later change nothing.
    """
    trials = subscribers.where("trial_end_date IS NOT NULL")
    arrived = engagement.join(trials.select("subid", "trial_end_date"), "subid").where("ingested_at <= trial_end_date")
    usage = arrived.groupBy("subid").agg(
        F.count(F.lit(1)).alias("duration"), F.max("date").alias("last_date"),
        *[F.sum(m).alias(f"{MEASURE_PREFIX[m]}_count") for m in MEASURES])
    outcome = first_service_record(service_records).select("subid", "trial_completed_TF")
    labelled = join_subscribers(trials.withColumn("revenue_cat", revenue_category("revenue_net")), outcome)
    counts = ["duration", "last_date", *[f"{MEASURE_PREFIX[m]}_count" for m in MEASURES]]
    return join_subscribers(labelled, usage, "left").select(
        *KNOWN_AT_SIGN_UP, *[c if c == "last_date" else F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        churn_label().alias("label"))


def trial_end_features_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training table without hindsight and return it."""
    features = trial_end_features(tables.subscribers(spark, base_dir), tables.engagement(spark, base_dir),
                                  tables.service_records(spark, base_dir))
    return save_table(features, "trial_end_features", out_dir)
