"""Spark session settings and the shared working folder used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# coalesces small shuffles at runtime; skew-join splitting protects the
# subscriber-keyed joins against one very hot key (such as an internal test
# account that owns a large share of the engagement rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "subsight",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` so one shuffle partition stays around 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, setting one only when unset.

    The folder comes from ``spark.checkpoint.dir``. A private temporary folder
    is made only for local sessions; on a cluster an unset value is an error,
    because executors on other machines could not see a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="subsight-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, for one table of one run.

    No two calls return the same folder, so a table that an earlier result still reads is
    never overwritten.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/subsight/{name}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, name: str, path: str | None = None,
               partition_by: str | None = None) -> DataFrame:
    """Write a table as Parquet and return it as read back, which also cuts its lineage.

    Goes to a new folder under the shared checkpoint folder unless ``path`` names one; an
    existing table at ``path`` is an error, since results may still read it.
    """
    spark = df.sparkSession
    path = path or fresh_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
