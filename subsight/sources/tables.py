"""Typed reads of the input tables.

Every reader takes the folder that holds the tables; nothing here knows a
particular data location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from subsight.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in floating columns into NULL, so missing has one spelling."""
    fixes = {f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
             for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    return df.withColumns(fixes) if fixes else df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the subscription tables with its declared schema."""
    if name == "ad_spend":
        return read_ad_spend(spark, base_dir)
    schema = schemas.SCHEMAS[name]
    return nan_to_null(spark.read.schema(schema).parquet(table_path(base_dir, name)))


def read_ad_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the wide spend sheet: a month column plus one numeric column per channel."""
    df = spark.read.parquet(table_path(base_dir, "ad_spend"))
    channels = [c for c in df.columns if c != "date"]
    return nan_to_null(df.select(F.col("date").cast("timestamp_ntz").alias("date"),
                                 *[F.col(c).cast("double").alias(c) for c in channels]))


def subscribers(spark, base_dir):
    return read_table(spark, base_dir, "subscribers")


def service_records(spark, base_dir):
    return read_table(spark, base_dir, "service_records")


def engagement(spark, base_dir):
    return read_table(spark, base_dir, "engagement")


def ad_spend(spark, base_dir):
    return read_table(spark, base_dir, "ad_spend")
