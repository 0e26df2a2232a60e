"""Keyed record selection: first record per key, latest status per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranks below every payment period, for records without one.
LOWEST_PERIOD = -(2 ** 31)
# Rows that one task groups or sorts at once, a small part of an executor's memory.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows in ranges of ``keys``, in as many partitions as it takes to keep each small.

    Left to itself, Spark merges partitions until there are about as many as cores, and the memory
    of a task that groups or sorts its rows grows with the table.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(max(least, -(-df.count() // rows_per_task)), *keys)


def first_by(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep, per ``key``, the whole row with the smallest ``order`` value.

    Written as one aggregation rather than a ranking window: the aggregate
    combines map-side, so a key with millions of rows ships one partial row
    per map task instead of every row to a single task. Each column is its
    own ``min_by`` (nulls kept as found on the chosen row), so a consumer
    that uses only some columns lets the optimizer drop the others' aggregates
    and the scan reads just those columns. Rows sharing the smallest order
    value must be exact copies for the choice to be unique.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.min_by(F.col(c), F.col(order)).alias(c) for c in others])


def latest_by(df: DataFrame, keys: list, rank_cols: list) -> DataFrame:
    """Keep, per ``keys``, the whole row that ranks highest on ``rank_cols``.

    ``rank_cols`` are Column expressions compared in order (a struct compare);
    put ``coalesce(x, lowest)`` in them to make nulls rank lowest.
    """
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*rank_cols)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), rank).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in others])


def first_service_record(service_records: DataFrame) -> DataFrame:
    """Each subscriber's first delivered service record (lowest ``row_seq``)."""
    return first_by(service_records, "subid", "row_seq").select(*service_records.columns)


def status_rank() -> list:
    """What makes a service record a subscriber's current one: the highest period, then the latest delivery."""
    return [F.coalesce(F.col("payment_period"), F.lit(LOWEST_PERIOD)), F.col("row_seq")]


def current_status(service_records: DataFrame) -> DataFrame:
    """Each subscriber's current service record."""
    return latest_by(service_records, ["subid"], status_rank())


def join_subscribers(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``subid`` two tables that both grow with the number of subscribers.

    Always by shuffling both. Spark estimates a table that is cut down to a few columns far below
    its real size, and would send millions of subscribers to all tasks through its driver.
    """
    return left.join(right.hint("merge"), "subid", how)
