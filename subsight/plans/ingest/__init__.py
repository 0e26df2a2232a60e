"""Landing raw engagement files as a clean, day-partitioned table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.session import fresh_dir, save_table
from subsight.sources import schemas, tables


def _checks(measures=schemas.MEASURES) -> list:
    checks = [(F.col("subid").isNull(), "missing subid"), (F.col("date").isNull(), "missing date")]
    return checks + [(F.col(m) < 0, f"negative {m}") for m in measures]


def invalid_reason(measures=schemas.MEASURES):
    """Why a raw engagement row is unusable, or null for a valid row."""
    checks = _checks(measures)
    return reduce(lambda acc, cr: acc.when(cr[0], F.lit(cr[1])),
                  checks[1:], F.when(checks[0][0], F.lit(checks[0][1])))


def any_invalid(measures=schemas.MEASURES):
    """True exactly for rows with a reason (null for valid rows with null measures).

    A plain OR of null tests and comparisons, so the Parquet scan takes it as
    a pushed filter and skips row groups whose statistics show no nulls in
    the keys and no negative measures: the quarantine pass reads almost
    nothing when the input is clean.
    """
    return reduce(lambda acc, c: acc | c, [c for c, _ in _checks(measures)])


def clean_engagement(raw: DataFrame) -> tuple:
    """(clean rows, quarantined rows with a reason) from raw engagement.

    Exact repeats (equal in every column) become one row. Values pass through
    as read: nothing is filled or trimmed. Range partitioning on (date, subid, ingested_at)
    gives each task a contiguous run of days, so the day-partitioned write
    opens about one file per day instead of one per day and task, and a very
    busy day, or one busy subscriber within it, is still split over several tasks.
    Copies share all three, so the full-row distinct needs no further shuffle.
    """
    reason = invalid_reason()
    quarantine = raw.where(any_invalid()).withColumn("reason", reason)
    clean = (raw.withColumn("reason", reason).where(F.col("reason").isNull()).drop("reason")
             .repartitionByRange("date", "subid", "ingested_at").dropDuplicates())
    return clean, quarantine


def engagement_intake_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read raw engagement, quarantine bad rows, write the clean table partitioned by day.

    Every run writes a folder of its own, so a rerun or a restart after a stop leaves one copy
    of each row and never disturbs a table that someone still reads.
    """
    root = out_dir or fresh_dir(spark, "engagement_intake")
    raw = spark.read.schema(schemas.ENGAGEMENT).parquet(tables.table_path(base_dir, "engagement"))
    clean, quarantine = clean_engagement(raw)
    save_table(quarantine, "quarantine", f"{root}/quarantine")
    save_table(clean, "clean", f"{root}/clean", partition_by="date")
    columns = [f.name for f in schemas.ENGAGEMENT.fields]
    return spark.read.schema(schemas.ENGAGEMENT).parquet(f"{root}/clean").select(*columns)
