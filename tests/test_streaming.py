"""Stream jobs over an arrival-ordered feed folder, including restart from a checkpoint."""

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from subsight.operators.records import spread
from subsight.plans import load_sql
from subsight.sources import tables
from subsight.streaming import engagement as st

PKG = "subsight.streaming"


def _feed(spark, base_dir, root, upto=None):
    """Split engagement into one file per arrival day with increasing times; return (dir, files)."""
    e = tables.engagement(spark, base_dir).withColumn("arrival_day", F.to_date("ingested_at"))
    e.repartition("arrival_day").write.mode("overwrite").partitionBy("arrival_day").parquet(f"{root}/staged")
    days = sorted(d for d in os.listdir(f"{root}/staged") if d.startswith("arrival_day="))
    files = []
    for i, d in enumerate(days):
        for f in sorted(os.listdir(f"{root}/staged/{d}")):
            if f.endswith(".parquet"):
                files.append((i, f"{root}/staged/{d}/{f}", f"{d[12:]}-{f}"))
    os.makedirs(f"{root}/feed", exist_ok=True)
    return files


def _publish(files, root, start, stop):
    for i, src, name in files[start:stop]:
        target = f"{root}/feed/{name}"
        shutil.copyfile(src, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory, small_dir):
    root = str(tmp_path_factory.mktemp("feed"))
    files = _feed(spark, small_dir, root)
    _publish(files, root, 0, len(files))
    return f"{root}/feed", max(1, math.ceil(len(files) / 6))


def test_stream_profile(spark, feed, small_dir, scratch):
    out = st.stream_profile(spark, feed[0], scratch, feed[1])
    assert_matches(out, load_sql(PKG, "lifetime_profile"), small_dir)


def test_daily_active(spark, feed, small_dir, scratch):
    out = st.daily_active(st.subscriber_days(spark, feed[0], scratch, feed[1]))
    assert_matches(out, load_sql(PKG, "daily_active"), small_dir)


def test_sessions(spark, feed, small_dir, scratch):
    out = st.sessions(st.subscriber_days(spark, feed[0], scratch, feed[1]))
    assert_matches(out, load_sql(PKG, "sessions"), small_dir)


def test_restart_counts_nothing_twice(spark, small_dir, tmp_path):
    root = str(tmp_path)
    files = _feed(spark, small_dir, root)
    half = len(files) // 2
    _publish(files, root, 0, half)
    out_dir = f"{root}/out"
    st.stream_profile(spark, f"{root}/feed", out_dir, 7)
    # More files arrive; the job restarts from its checkpoint.
    _publish(files, root, half, len(files))
    out = st.stream_profile(spark, f"{root}/feed", out_dir, 7)
    assert_matches(out, load_sql(PKG, "lifetime_profile"), small_dir)
    days = st.subscriber_days(spark, f"{root}/feed", f"{root}/days", 50)
    assert_matches(st.daily_active(days), load_sql(PKG, "daily_active"), small_dir)


def test_tasks_that_group_nearly_distinct_rows_stay_small(spark):
    rows = spark.range(20_000).select(F.col("id").alias("subid"), F.lit(1).alias("date"))
    sizes = [r["count"] for r in spread(rows, "subid", "date", rows_per_task=1000).groupBy(
        F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 3000


def test_merge_of_subscriber_days_is_spread(spark, feed, scratch):
    plan = st.subscriber_days(spark, feed[0], scratch, feed[1])._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
