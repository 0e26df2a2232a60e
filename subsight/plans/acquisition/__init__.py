"""Acquisition cost and lifetime value, from the raw tables and a churn-score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from subsight.session import fresh_dir, save_table
from subsight.sources import tables


def attribution_channel_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of an acquisition channel, and the most frequent one, which it should have.

    Spellings of a channel differ in case and in white space around them. Exact matching leaves
    the rare ones out of acquisition cost.
    """
    spellings = tables.subscribers(spark, base_dir).where("attribution_technical IS NOT NULL").groupBy(
        "attribution_technical").agg(F.count(F.lit(1)).alias("subscribers"))
    same = F.lower(F.regexp_replace("attribution_technical", r"(?U)^\s+|\s+$", ""))
    usual = Window.partitionBy(same).orderBy(F.desc("subscribers"), "attribution_technical")
    named = spellings.withColumn("channel", F.first("attribution_technical").over(usual))
    return named.withColumn("differs", F.col("attribution_technical") != F.col("channel"))
