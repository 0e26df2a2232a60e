"""Reading corpus tables, and small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the corpus folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def share_of_ids(column: str, modulus: int) -> Column:
    """A fixed number from 0 to ``modulus`` - 1 drawn from an id, for held-out splits."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A table of a few rows known to the driver, as a plain JVM-side plan."""
    import json
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def sample_of(rows: DataFrame, id_col: str, about: int) -> DataFrame:
    """About ``about`` rows (all, if there are fewer), always the same ones for the same ids."""
    total = max(1, rows.count())
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(total)) < about)
