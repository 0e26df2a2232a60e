"""Order-dependent results (global ranks, running totals) without a one-task window.

A window with ``orderBy`` but no ``partitionBy`` sends every row to one task.
Instead the rows are range-partitioned on the ordering, each range computes
local running totals, and the per-range totals (one row per range) give each
range its offset. Ranges split by the full ordering key, so one value held by
a large share of the rows still spreads over several tasks when the ordering
includes a tie-breaking key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.session import ensure_checkpoint_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_sums(df: DataFrame, order: list, values: dict, partitions: int | None = None) -> DataFrame:
    """Add exclusive running totals in ``order``: column name -> value expression.

    The output column ``name`` holds the sum of the value over all rows that
    come strictly before the row in ``order`` (ties in ``order`` are broken
    arbitrarily, so make ``order`` a total order when that matters). The
    range-partitioned frame is checkpointed so the range ids used by the
    local totals and by the offsets come from one and the same shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    names = list(values)
    staged = df.select("*", *[values[n].alias(f"__v_{n}") for n in names])
    ranged = staged.repartitionByRange(_partitions(df, partitions), *order)
    ranged = ranged.withColumn("__pid", F.spark_partition_id()).checkpoint()

    local_w = (Window.partitionBy("__pid").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumns({f"__l_{n}": F.coalesce(F.sum(f"__v_{n}").over(local_w), F.lit(0))
                                for n in names})
    totals = ranged.groupBy("__pid").agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in names])
    # One row per range: a single-task window here is bounded by the range count.
    off_w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[F.coalesce(F.sum(f"__t_{n}").over(off_w), F.lit(0))
                                       .alias(f"__o_{n}") for n in names])
    joined = local.join(F.broadcast(offsets), "__pid", "inner")
    out = joined.withColumns({n: F.col(f"__o_{n}") + F.col(f"__l_{n}") for n in names})
    return out.drop("__pid", *[f"__{k}_{n}" for n in names for k in ("v", "l", "o")])


def global_rank(df: DataFrame, order: list, name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based row number in ``order`` (which should be a total order)."""
    ranked = prefix_sums(df, order, {"__before": F.lit(1).cast("bigint")}, partitions)
    return ranked.withColumn(name, F.col("__before") + F.lit(1)).drop("__before")


def exact_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One-row frame with the exact ROC AUC, ties counting one half.

    Rows are first aggregated per distinct score (so a score shared by many
    rows is one row), then each score's positives are credited with the
    negatives ranked below it plus half of its own.
    """
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    ranked = prefix_sums(per_score, [F.col(score).asc()], {"neg_below": F.col("neg")})
    credit = F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))
    agg = ranked.agg(F.sum(credit).alias("c"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return agg.select(F.try_divide(F.col("c"), (F.col("p") * F.col("n")).cast("double")).alias("auc"))
