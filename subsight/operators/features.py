"""Model inputs from the modelling base: labels, splits, screens and feature matrices.

Feature preparation is fit-then-transform. Two small jobs learn what depends
on the data (null counts per column and the category levels). Levels are rows
of a table, not expressions of a plan, so a column may have any number of them:
the long (subid, feature, value) form joins them, and the vectors that models
train on hold one entry per category column, whatever the number of levels.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from subsight.functions.columns import churn_label, uniform_draw
from subsight.operators.profiling import null_counts
from subsight.session import save_table

# Columns the original analysis dropped before any modelling: dates, money and
# billing details, tenure outcomes and free-text or location fields.
NAMED_DROPS = (
    "account_creation_date", "account_creation_date_svc", "trial_end_date", "cancel_date",
    "last_payment", "monthly_price", "revenue_net", "revenue_net_1month", "billing_channel",
    "months_per_bill_period", "initial_credit_card_declined", "duration",
    "creation_until_cancel_days", "cancel_before_trial_end", "attribution_survey", "country",
    "language", "customer_service_rep_id",
)
# Further drops for churn: the next payment date and everything that defines the label.
CHURN_DROPS = ("next_payment", "revenue_cat", "paid_TF", "trial_completed_TF",
               "refund_after_trial_TF")

SEGMENT_CATEGORIES = ("plan_type", "intended_use", "attribution_technical", "op_sys",
                      "start_month", "end_month", "revenue_cat")
CHURN_CATEGORIES = ("intended_use", "attribution_technical", "op_sys", "plan_type",
                    "start_month", "end_month")

# Null-count limit above which a column is too sparse to be a feature.
SPARSE_LIMIT = 10_000
# Key, file position and study bookkeeping columns are never features.
NOT_FEATURES = ("subid", "row_seq", "label", "split", "fold")


def churn_labels(base: DataFrame) -> DataFrame:
    """(subid, the three label inputs as read, label)."""
    return base.select("subid", "trial_completed_TF", "refund_after_trial_TF", "revenue_cat",
                       churn_label().alias("label"))


def split_assignment(base: DataFrame, test_share: float = 0.3, folds: int = 5) -> DataFrame:
    """Reproducible train/test split and cross-validation fold per subid.

    Both come from key-derived draws, so they do not change with partitioning
    or row order, and folds are stratified in expectation.
    """
    u = uniform_draw("split", "subid")
    return base.select(
        "subid", u.alias("u"),
        F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.floor(F.lit(folds) * uniform_draw("fold", "subid")).cast("int").alias("fold"))


def sparse_screen(df: DataFrame, limit: float = SPARSE_LIMIT) -> DataFrame:
    """(column_name, null_count, dropped): dropped when nulls exceed ``limit``.

    ``limit`` is an absolute count; a value below 1 is read as a share of rows.
    """
    counts = null_counts(df, "t")
    bound = (F.col("row_count") * F.lit(float(limit))) if limit < 1 else F.lit(limit)
    return counts.select("column_name", "null_count", (F.col("null_count") > bound).alias("dropped"))


def sparse_columns(df: DataFrame, limit: float = SPARSE_LIMIT) -> list:
    """Names of the columns ``sparse_screen`` drops (one small aggregate job)."""
    return [r.column_name for r in sparse_screen(df, limit).where("dropped").collect()]


def _level(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("0"))


def _category_values(df: DataFrame, columns, *keep: str) -> DataFrame:
    """(keep..., column_name, level): the value of each row in each category column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _level(c).alias("level")) for c in columns])
    return df.select(*keep, F.inline(pairs))


def category_levels(df: DataFrame, columns) -> DataFrame:
    """(column_name, level): the distinct values of each category column, null read as '0'."""
    return save_table(_category_values(df, [c for c in columns if c in df.columns]).distinct(), "category_levels")


def indicators_long(df: DataFrame, levels: DataFrame, columns) -> DataFrame:
    """(subid, column_name, level, indicator) for every subid and observed level.

    The levels are joined by column name: Spark sends them to all rows if their table is small.
    """
    values = _category_values(df, columns, "subid").withColumnRenamed("level", "value")
    return values.join(levels, "column_name").select(
        "subid", "column_name", "level", (F.col("value") == F.col("level")).cast("int").alias("indicator"))


class FeatureSpec:
    """Learned feature layout: the numeric columns, then one indicator per level of each category column."""

    def __init__(self, df: DataFrame, categories):
        self.categories = [c for c in df.columns if c in categories]
        self.numbers = [f.name for f in df.schema if f.name not in (*NOT_FEATURES, *categories)
                        and isinstance(f.dataType, (BooleanType, NumericType))]
        self.levels = category_levels(df, self.categories)

    @cached_property
    def labels(self) -> list:
        """Sorted levels per category column, each after an underscore, as the encoder takes no empty names."""
        found = {c: [] for c in self.categories}
        for r in self.levels.toLocalIterator():
            found[r.column_name].append(f"_{r.level}")
        return [sorted(found[c]) for c in self.categories]

    @cached_property
    def names(self) -> list:
        """Feature names in the order of the vectors."""
        return self.numbers + [c + v for c, vs in zip(self.categories, self.labels) for v in vs]

    def _number(self, name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    def long(self, df: DataFrame) -> DataFrame:
        """(subid, feature, value) rows, one per subscriber and feature."""
        numbers = F.array(*[F.struct(F.lit(n).alias("feature"), self._number(n).alias("value")) for n in self.numbers])
        indicators = indicators_long(df, self.levels, self.categories).select(
            "subid", F.concat("column_name", F.lit("_"), "level").alias("feature"),
            F.col("indicator").cast("double").alias("value"))
        return df.select("subid", F.inline(numbers)).unionByName(indicators)

    def vector(self, df: DataFrame, keep=("subid",)) -> DataFrame:
        """``keep`` columns plus the features as an ML vector; a level that was not learned is all zeros."""
        codes, flags = ([f"{kind}_{i}" for i in range(len(self.categories))] for kind in ("code", "flag"))
        rows = df.select(
            F.struct(*keep).alias("kept"), array_to_vector(F.array(*map(self._number, self.numbers))).alias("numbers"),
            *[F.concat(F.lit("_"), _level(c)).alias(f"level_{i}") for i, c in enumerate(self.categories)])
        for i, (labels, code) in enumerate(zip(self.labels, codes)):
            rows = StringIndexerModel.from_labels(labels, f"level_{i}", code, handleInvalid="keep").transform(rows)
        if codes:
            # Unknown levels have the last index, which the encoder drops.
            rows = OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=True).fit(rows).transform(rows)
        rows = VectorAssembler(inputCols=["numbers", *flags], outputCol="features").transform(rows)
        return rows.select("kept.*", "features")


def segmentation_prepared(base: DataFrame, limit: float = SPARSE_LIMIT) -> DataFrame:
    """The base after the segmentation drops (named, mean columns, sparse columns)."""
    kept = base.drop(*NAMED_DROPS)
    kept = kept.drop(*[c for c in kept.columns if "avg" in c])
    return kept.drop(*sparse_columns(kept, limit))


def segmentation_features(base: DataFrame, limit: float = SPARSE_LIMIT) -> tuple:
    """(prepared frame, FeatureSpec) for k-means: unscaled, categories one-hot, nulls 0."""
    kept = segmentation_prepared(base, limit)
    return kept, FeatureSpec(kept, SEGMENT_CATEGORIES)


def churn_prepared(base: DataFrame, limit: float = SPARSE_LIMIT) -> DataFrame:
    """The base after the churn drops; missing intended use and OS become 'other'."""
    kept = base.drop(*NAMED_DROPS).drop(*CHURN_DROPS)
    kept = kept.drop(*sparse_columns(kept, limit)).drop("renew")
    fills = {c: F.coalesce(F.col(c), F.lit("other")) for c in ("intended_use", "op_sys")
             if c in kept.columns}
    return kept.withColumns(fills)


def churn_features(base: DataFrame, limit: float = SPARSE_LIMIT) -> tuple:
    """(prepared frame, FeatureSpec) for the churn models; subid is not a feature."""
    kept = churn_prepared(base, limit)
    return kept, FeatureSpec(kept, CHURN_CATEGORIES)
