"""Churn labels, splits, feature matrices and classifiers on the modelling base.

The modelling base is written once to the shared folder and read back, so
the several small jobs of feature preparation and the model fits read a
materialised table instead of recomputing the joins.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.columns import churn_label, uniform_draw
from subsight.models import logistic as lr
from subsight.operators import features as fx
from subsight.operators.experiments import outcome_sizes
from subsight.plans.bases import load_modelling_base, modelling_base_table
from subsight.session import save_table

LOGISTIC_C = (0.01, 0.1, 1.0, 10.0, 100.0)
TREE_DEPTHS = (3, 4, 5, 6, 7)
TEST_SHARE = 0.3
FOLDS = 5


def churn_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn label per modelling-base subscriber with the three inputs as read."""
    return fx.churn_labels(load_modelling_base(spark, base_dir))


def train_test_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible train/test split and cross-validation fold per subscriber."""
    return fx.split_assignment(load_modelling_base(spark, base_dir), TEST_SHARE, FOLDS)


def sparse_column_screen(spark: SparkSession, base_dir: str, limit: float = fx.SPARSE_LIMIT) -> DataFrame:
    """Null count of every modelling-base column and whether it is too sparse to use."""
    return fx.sparse_screen(modelling_base_table(spark, base_dir), limit)


def category_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot indicators of the category columns, one row per subscriber and level."""
    base = modelling_base_table(spark, base_dir)
    return fx.indicators_long(base, fx.category_levels(base, fx.SEGMENT_CATEGORIES), fx.SEGMENT_CATEGORIES)


def segmentation_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unscaled segmentation features per subscriber, long form."""
    kept, spec = fx.segmentation_features(modelling_base_table(spark, base_dir))
    return spec.long(kept)


def churn_feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unscaled churn-model features per subscriber, long form."""
    kept, spec = fx.churn_features(modelling_base_table(spark, base_dir))
    return spec.long(kept)


def as_arrays(rows: DataFrame) -> DataFrame:
    """The same rows with ``features`` as an array, as the logistic solver expects."""
    return rows.withColumn("features", vector_to_array("features"))


def _splits(rows):
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _logistic_scores(rows, weights):
    test = as_arrays(rows.where(F.col("split") == "test"))
    return test.select("subid", "label", lr.probability(weights).alias("churn_probability"))


METRIC_SCHEMA = ("auc double, tn bigint, fp bigint, fn bigint, tp bigint, recall double, "
                 "precision double, cv_train double, cv_test double")


def rep_churn_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn per customer-service representative (null as its own group)."""
    labelled = load_modelling_base(spark, base_dir).select(
        "customer_service_rep_id", churn_label().alias("label"))
    agg = labelled.groupBy("customer_service_rep_id").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col("label") == 1).alias("churners"))
    return agg.withColumn("churn_rate", F.col("churners") / F.col("subscribers"))


def trial_usage_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn rate by number of days with engagement in the trial period (period 0)."""
    base = load_modelling_base(spark, base_dir)
    labelled = base.select("p0_active_days", churn_label().alias("label"))
    agg = labelled.groupBy("p0_active_days").agg(
        F.count(F.lit(1)).alias("subscribers"), F.count_if(F.col("label") == 1).alias("churners"))
    return agg.withColumn("churn_rate", F.col("churners") / F.col("subscribers"))


def churn_class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churned and retained subscribers in the modelling base."""
    labelled = load_modelling_base(spark, base_dir).select(churn_label().alias("label"))
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("subscribers"))


def churn_outcome_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-tab of trial completion, refund and revenue class, to check what counts as churn."""
    return outcome_sizes(load_modelling_base(spark, base_dir))
