"""Jobs that write tables: intake, CSV hand-over and the incremental upserts."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from subsight.operators import engagement
from subsight.plans import churn, ingest, load_sql, upserts
from subsight.sources import csv_io, tables
from subsight.sources.partials import PartialTable


def test_intake_matches_sql_and_quarantines(spark, odd_dir, scratch):
    out = ingest.engagement_intake_job(spark, odd_dir, out_dir=f"{scratch}/t")
    assert_matches(out, load_sql("subsight.plans.ingest", "clean_engagement"), odd_dir)
    assert any(d.startswith("date=") for d in os.listdir(f"{scratch}/t/clean"))
    # A rerun writes its own table; the earlier result stays readable.
    again = ingest.engagement_intake_job(spark, odd_dir)
    assert again.count() == out.count()


def test_intake_reasons(spark):
    rows = [(1, "2024-01-01", 3), (None, "2024-01-01", 1), (2, None, 1), (3, "2024-01-02", -1),
            (1, "2024-01-01", 3)]
    df = spark.createDataFrame(rows, "subid long, d string, app_opens long").select(
        "subid", F.to_date("d").alias("date"), "app_opens",
        *[F.lit(None).cast("long").alias(m) for m in
          ("cust_service_mssgs", "num_videos_completed", "num_videos_more_than_30_seconds",
           "num_videos_rated", "num_series_started")],
        F.lit(None).cast("int").alias("payment_period"), F.lit(None).cast("timestamp_ntz").alias("ingested_at"))
    clean, bad = ingest.clean_engagement(df)
    assert clean.count() == 1
    assert sorted(r.reason for r in bad.collect()) == ["missing date", "missing subid", "negative app_opens"]


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up values chosen to stress CSV quoting, spacing and line breaks.
    rows = [(1, 'say "hi", ok', " lead", True, 1.0000000000000002),
            (2, "line\nbreak\r\nand, comma", "trail ", None, None),
            (3, "", None, False, -0.0), (4, "عربي 😀", "", True, 1e-300), (5, "\\N", "\\\\N", False, 2.0)]
    df = spark.createDataFrame(rows, "id long, text string, other string, flag boolean, x double") \
        .withColumn("ts", F.to_timestamp_ntz(F.lit("2024-02-29 13:14:15.123456")))
    csv_io.write_csv(df, f"{scratch}/t")
    back = csv_io.read_csv(spark, f"{scratch}/t", df.schema)
    assert csv_io.differences(df, back) == 0
    assert sorted(df.select("text", "other").collect(), key=str) == sorted(
        back.select("text", "other").collect(), key=str)
    assert csv_io.differences(df, back.where("id > 1")) == 1


def test_two_results_on_one_base_can_be_joined(spark, small_dir):
    matrix = churn.segmentation_feature_matrix(spark, small_dir)
    indicators = churn.category_indicators(spark, small_dir)
    again = churn.segmentation_feature_matrix(spark, small_dir)
    assert matrix.join(indicators, "subid").count() == indicators.count() * matrix.count() / indicators.select(
        "subid").distinct().count()
    assert again.count() == matrix.count()


def _delivered(spark, base_dir):
    return tables.engagement(spark, base_dir).withColumn(
        "batch", F.date_format(F.to_date("ingested_at"), "yyyy-MM-dd"))


def _contents(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_rows_without_a_batch_are_applied_once(spark, scratch):
    rows = [(None, 1, 0, 5), (None, 1, 1, 6), ("b", 1, 2, 7), (None, 2, 0, 8)]
    df = spark.createDataFrame(rows, "batch string, subid long, payment_period int, row_seq long")
    table = PartialTable(spark, f"{scratch}/t", lambda r: r.groupBy("subid").agg(F.sum("row_seq").alias("row_seq")))
    for _ in range(2):
        table.add(df.drop("payment_period"))
        assert _contents(table.rows()) == [(1, 18), (2, 8)]
    assert _contents(table.rows(upto="a")) == [(1, 11), (2, 8)]


def test_many_runs_are_folded(spark, scratch):
    table = PartialTable(spark, f"{scratch}/t", lambda r: r.groupBy("k").agg(F.sum("n").alias("n")), most_runs=2)
    for b in "abcde":
        batch = spark.createDataFrame([(b, 1, 1), (b, 2, 10)], "batch string, k long, n long")
        table.add(batch)
        table.add(batch)
    assert _contents(table.rows()) == [(1, 5), (2, 50)]
    _, runs, folded = table._latest()
    assert len(runs) <= 2 and folded >= "c"
    with pytest.raises(ValueError, match="folded"):
        table.rows(upto="a")


def test_status_upsert(spark, odd_dir, scratch):
    for _ in range(2):
        out = upserts.subscriber_status_upsert(spark, odd_dir, batch_rows=500, table_path=f"{scratch}/t")
        assert_matches(out, load_sql("subsight.plans.upserts", "subscriber_status"), odd_dir)


def test_late_older_period_does_not_replace(spark, scratch):
    rows = [(1, 2, 10), (1, 1, 20), (1, None, 30), (2, None, 5), (2, 0, 4), (1, 2, 10)]
    df = spark.createDataFrame(rows, "subid long, payment_period int, row_seq long")
    df = df.withColumn("batch", F.lpad(F.col("row_seq").cast("string"), 4, "0"))
    out = {r.subid: r.row_seq for r in upserts.upsert_status(df, f"{scratch}/t").collect()}
    assert out == {1: 10, 2: 4}
    assert upserts.upsert_status(df, f"{scratch}/t", upto="0004").collect()[0].row_seq == 4


def test_profile_table_holds_ranges_of_subscribers(spark, small_dir, scratch):
    upserts.upsert_profile(_delivered(spark, small_dir), f"{scratch}/t")
    files = spark.read.parquet(f"{scratch}/t/runs/*/rows").groupBy(F.input_file_name()).agg(
        F.min("subid").alias("low"), F.max("subid").alias("high")).orderBy("low", "high").collect()
    assert len(files) > 1 and all(a.high <= b.low for a, b in zip(files, files[1:]))
