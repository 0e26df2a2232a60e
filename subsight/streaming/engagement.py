"""Structured Streaming jobs over the engagement feed.

The feed is a folder of Parquet files read in arrival order. Each micro-batch is reduced to
counts, sums and extremes per key and written to a folder named by its batch id; readers merge
the folders. Merging has no event-time horizon, so a row counts however late it arrives, and a
retried batch replaces its own folder, so a job restarted from its checkpoint ends as a clean
run would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.functions.columns import month_name
from subsight.operators.records import spread
from subsight.sources.schemas import ENGAGEMENT, MEASURE_PREFIX, MEASURES

SESSION_GAP_DAYS = 3


def reduce_feed(spark: SparkSession, feed_dir: str, out_dir: str,
                reduce: Callable[[DataFrame], DataFrame], files_per_trigger: int = 1) -> DataFrame:
    """Apply ``reduce`` to every micro-batch available now; return all batches' rows so far."""
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{out_dir}/batches/batch_id={batch_id:012d}")

    feed = (spark.readStream.schema(ENGAGEMENT).option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false").parquet(feed_dir))
    (feed.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    try:
        return spark.read.parquet(f"{out_dir}/batches").drop("batch_id")
    except AnalysisException:  # nothing has arrived yet
        return reduce(spark.createDataFrame([], ENGAGEMENT))


def stream_profile(spark: SparkSession, feed_dir: str, out_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Lifetime profile per subscriber, maintained from the feed."""
    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy("subid").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(f"s_{m}") for m in MEASURES],
            F.min("date").alias("first_date"), F.max("date").alias("last_date"))

    parts = reduce_feed(spark, feed_dir, out_dir, reduce, files_per_trigger)
    return profile_view(parts.groupBy("subid").agg(
        F.sum("n").alias("n"), *[F.sum(f"s_{m}").alias(f"s_{m}") for m in MEASURES],
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))


def profile_view(state: DataFrame) -> DataFrame:
    """The 17 lifetime columns from per-subscriber sums."""
    n = F.col("n")
    cols = ["subid", n.alias("duration"), n.alias("active_days"),
            F.try_divide(n.cast("double"), n.cast("double")).alias("active_pct")]
    for m in MEASURES:
        p = MEASURE_PREFIX[m]
        cols += [F.col(f"s_{m}").alias(f"{p}_count"), (F.col(f"s_{m}") / n).alias(f"{p}_avg")]
    cols += [month_name("first_date").alias("start_month"), month_name("last_date").alias("end_month")]
    return state.select(*cols)


def subscriber_days(spark: SparkSession, feed_dir: str, out_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """(subid, date, rows, active) per subscriber and day, maintained from the feed.

    Nearly every row is a day of its own, so the merge is spread over tasks of a bounded size.
    """
    active = F.coalesce(F.col("app_opens") != 0, F.lit(False)).cast("int")

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy("subid", "date").agg(
            F.count(F.lit(1)).alias("rows"), F.max(active).alias("active"))

    parts = reduce_feed(spark, feed_dir, out_dir, reduce, files_per_trigger)
    return spread(parts, "subid", "date").groupBy("subid", "date").agg(
        F.sum("rows").alias("rows"), F.max("active").alias("active"))


def daily_active(days: DataFrame) -> DataFrame:
    """Per date: all rows, distinct subscribers and distinct active subscribers."""
    return days.groupBy("date").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("active") == 1).alias("active_subscribers"))


def sessions(days: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Runs of activity dates per subscriber; a gap of more than ``gap_days`` days starts a new one.

    The window runs over one subscriber's distinct dates, which are bounded
    by the calendar, however many rows a subscriber has per day.
    """
    w = Window.partitionBy("subid").orderBy("date")
    gap = F.date_diff(F.col("date"), F.lag("date").over(w))
    starts = F.when(gap.isNull() | (gap > gap_days), F.lit(1)).otherwise(F.lit(0))
    numbered = days.withColumn("start", starts).withColumn("session", F.sum("start").over(w))
    return numbered.groupBy("subid", "session").agg(
        F.min("date").alias("session_start"), F.max("date").alias("session_end"),
        F.count(F.lit(1)).alias("active_dates"), F.sum("rows").cast("bigint").alias("rows")).drop("session")
