"""Trial-end forecasts and monthly figures of the service population."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from subsight.plans import load_sql, population, trials
from subsight.sources import tables

CASES = [(trials.trial_end_features_job, "trials", "trial_end_features"), (population.subscriber_movement, "population", "movement"),
         (population.recurring_revenue, "population", "recurring_revenue"),
         (population.billing_history_audit, "population", "billing_audit")]


@pytest.mark.parametrize("fn,package,sql", CASES, ids=[c[2] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, fn, package, sql):
    base_dir = request.getfixturevalue(which)
    assert_matches(fn(spark, base_dir), load_sql(f"subsight.plans.{package}", sql), base_dir)


def test_rows_after_the_trial_change_nothing(spark, small_dir):
    subs, e, s = (getattr(tables, t)(spark, small_dir) for t in ("subscribers", "engagement", "service_records"))
    ends = subs.select("subid", "trial_end_date")
    # Made-up rows that arrive a second late, for activity within the trial.
    late = e.join(ends, "subid").where("ingested_at <= trial_end_date").withColumns({
        "ingested_at": F.col("trial_end_date") + F.expr("INTERVAL 1 SECOND"), "app_opens": F.lit(1000).cast("long")}).select(*e.columns)
    assert late.count() > 0
    with_late = trials.trial_end_features(subs, e.unionByName(late), s)
    assert sorted(with_late.collect(), key=str) == sorted(trials.trial_end_features(subs, e, s).collect(), key=str)


def _trials(spark, n=3000):
    """Made-up trials whose churn depends on use and plan."""
    rng, rows = random.Random(1), []
    for i in range(n):
        end = datetime.datetime(2023, 10, 1) + datetime.timedelta(days=i % 180)
        opens, plan = rng.randint(0, 40), rng.choice(["a", "b"])
        churned = int(rng.random() < (0.8 if opens < 15 else 0.2) + (0.1 if plan == "a" else -0.1))
        rows.append((i, end, plan, None, None, opens, end.date() if opens else None, opens, churned))
    return spark.createDataFrame(rows, "subid long, trial_end_date timestamp_ntz, plan_type string, attribution_technical string, "
                                       "retarget_TF boolean, duration long, last_date date, appopen_count long, label int")


def test_months_without_movement_are_listed(spark, scratch):
    rows = [(1, 0, 1, "2023-01-31", "2023-04-02"), (2, 0, 2, "2023-04-01", "2023-02-01"), (3, 0, 3, "2023-04-30", None),
            (4, 0, 4, None, "2022-01-01"), (1, 0, 1, "2023-01-31", "2023-04-02")]
    df = spark.createDataFrame(rows, "subid long, payment_period int, row_seq long, a string, c string").withColumns(
        {"account_creation_date": F.col("a").cast("timestamp_ntz"), "cancel_date": F.col("c").cast("timestamp_ntz")})
    full = tables.schemas.SERVICE_RECORDS
    df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in full]).write.parquet(
        f"{scratch}/service_records.parquet")
    assert [tuple(r) for r in population.subscriber_movement(spark, scratch).orderBy("month").collect()] == [
        ("2023-01", 0, 1, 0, 1, 0.0), ("2023-02", 1, 0, 0, 1, 0.0), ("2023-03", 1, 0, 0, 1, 0.0), ("2023-04", 1, 2, 2, 1, pytest.approx(2 / 3))]
