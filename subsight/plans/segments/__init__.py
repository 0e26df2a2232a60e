"""Behavioural segmentation: k-means on the unscaled usage features of the modelling base."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from subsight.operators import features as fx
from subsight.operators import segments as seg
from subsight.plans.bases import modelling_base_table
from subsight.session import fresh_dir, save_table

SEGMENTS = 3


def segment_centroids(spark: SparkSession, base_dir: str, clusters: DataFrame) -> DataFrame:
    """Mean of every segmentation feature in every cluster of ``clusters`` (subid, cluster)."""
    kept, spec = fx.segmentation_features(modelling_base_table(spark, base_dir))
    return seg.centroids(spec.vector(kept), spec.names, clusters)


def segment_distinguishing_features(spark: SparkSession, base_dir: str, clusters: DataFrame) -> DataFrame:
    """Features whose cluster means change enough from cluster to cluster."""
    return seg.distinguishing_features(segment_centroids(spark, base_dir, clusters))


def segment_summary(spark: SparkSession, base_dir: str, clusters: DataFrame) -> DataFrame:
    """Size, churn rate and typical usage of each cluster in ``clusters``."""
    return seg.segment_summary(modelling_base_table(spark, base_dir), clusters)
