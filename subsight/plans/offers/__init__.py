"""Retention offers, offer sweeps and score evaluation over a churn-score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from subsight.session import save_table
