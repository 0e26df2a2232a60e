"""Segment profiles: centroids per feature, distinguishing features, segment summaries."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.columns import churn_label
from subsight.operators.records import join_subscribers


def centroids(vectors: DataFrame, names: list, clusters: DataFrame) -> DataFrame:
    """(cluster, feature, mean, size): the mean of every feature in every cluster.

    ``vectors`` has a subid and its features, named by ``names``. One vector of sums per cluster
    is aggregated and turned into long form afterwards, instead of aggregating the long matrix
    that has one row per subscriber and feature.
    """
    joined = join_subscribers(vectors.select("subid", "features"), clusters.select("subid", "cluster"))
    sums = joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), Summarizer.sum(F.col("features")).alias("sums"))
    named = vectors.sparkSession.createDataFrame(list(enumerate(names)), "pos int, feature string")
    return sums.select(F.col("cluster").cast("int").alias("cluster"), "size", F.posexplode(vector_to_array("sums"))).join(
        named, "pos").select("cluster", "feature", (F.col("col") / F.col("size")).alias("mean"), "size")


def distinguishing_features(centroids_long: DataFrame, clusters=(0, 1, 2),
                            min_change: float = 0.1, absolute: bool = False) -> DataFrame:
    """Per feature: successive differences of cluster means and whether it is kept.

    Differences are signed by default, as in the original analysis, so a
    feature that only falls from cluster to cluster is not kept;
    ``absolute=True`` compares sizes of change instead.
    """
    ids = list(clusters)
    wide = centroids_long.groupBy("feature").pivot("cluster", ids).agg(F.first("mean"))
    diffs = [F.col(str(ids[i + 1])) - F.col(str(ids[i])) for i in range(len(ids) - 1)]
    if absolute:
        diffs = [F.abs(d) for d in diffs]
    named = [d.alias(f"d{i + 1}") for i, d in enumerate(diffs)]
    out = wide.select("feature", *named)
    max_diff = F.greatest(*[F.col(f"d{i + 1}") for i in range(len(diffs))]) if len(diffs) > 1 \
        else F.col("d1")
    return out.withColumn("max_diff", max_diff).withColumn("kept", F.col("max_diff") >= F.lit(min_change))


def segment_summary(base: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster: size, churn rate, mean lifetime app opens and duration, paid share."""
    joined = join_subscribers(
        base.select("subid", "appopen_count", "duration", "paid_TF", churn_label().alias("label")),
        clusters.select("subid", "cluster"))
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.avg("label").alias("churn_rate"),
        F.avg("appopen_count").alias("mean_appopen_count"),
        F.avg("duration").alias("mean_duration"),
        F.avg(F.coalesce(F.col("paid_TF"), F.lit(False)).cast("double")).alias("paid_share"))
