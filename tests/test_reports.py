"""Profiles and descriptive reports against reference SQL and exact recounts."""

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from subsight.operators import engagement as eng
from subsight.operators import segments as seg
from subsight.plans import bases, load_sql
from subsight.plans import reports as rp

PKG = "subsight.plans.reports"

CASES = [
    (rp.engagement_profile, "engagement_profile"),
    (rp.table_shapes, "table_shapes"),
    (rp.null_profile, "null_profile"),
    (rp.plan_mix, "plan_mix"),
    (rp.preview_subscribers, "preview_subscribers"),
    (rp.first_service_record_query, "first_service_record"),
    (rp.engagement_window_stats, "window_stats"),
    (rp.engagement_first_last, "first_last"),
    (rp.late_engagement_report, "late_arrivals"),
    (rp.engagement_period_activity, "period_activity"),
    (rp.revenue_by_plan_month, "revenue_by_plan_month"),
    (rp.cohort_retention_matrix, "cohort_retention"),
    (rp.subscriber_source_audit, "source_audit"),
    (rp.subscription_survival_curve, "survival_curve"),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    base_dir = request.getfixturevalue(which)
    assert_matches(fn(spark, base_dir), load_sql(PKG, sql), base_dir)


def test_wide_profile_agrees_with_long(spark, odd_dir):
    from subsight.sources import tables
    e = tables.engagement(spark, odd_dir)
    wide = {r.subid: r for r in eng.profile_wide(e).collect()}
    long = eng.profile_long(e).collect()
    assert len(eng.wide_feature_names()) == 73
    for r in long:
        w = wide[r.subid]
        if r.period == "all":
            assert w.duration == r.duration and w.appopen_count == r.appopen_count
            assert w.start_month == r.start_month and w.end_month == r.end_month
        else:
            assert w[f"{r.period}_active_days"] == r.active_days
            assert w[f"{r.period}_msg_count"] == r.msg_count
            assert w[f"{r.period}_vd_30s_avg"] == pytest.approx(r.vd_30s_avg)
    periods = {(r.subid, r.period) for r in long}
    for sid, w in wide.items():
        for k in range(4):
            if (sid, f"p{k}") not in periods:
                assert w[f"p{k}_active_days"] is None and w[f"p{k}_appopen_avg"] is None


def test_profile_edge_case(spark):
    rows = [(1, "2024-01-01", 2, 0), (1, "2024-01-02", 0, 0), (1, "2024-01-03", None, 0),
            (1, "2024-02-04", 4, None)]
    df = spark.createDataFrame(rows, "subid long, d string, app_opens long, payment_period int")
    from pyspark.sql import functions as F
    from subsight.sources.schemas import MEASURES
    df = df.select("subid", F.to_date("d").alias("date"), "payment_period",
                   *[F.col("app_opens") if m == "app_opens" else F.lit(None).cast("long").alias(m)
                     for m in MEASURES if m != "payment_period"])
    got = {r.period: r for r in eng.profile_long(df).collect()}
    a = got["all"]
    assert (a.duration, a.active_days, a.active_pct, a.appopen_count, a.appopen_avg) == (4, 4, 1.0, 6, 1.5)
    assert (a.start_month, a.end_month) == ("January", "February")
    assert set(got) == {"all", "p0"}
    flagged = {r.period: r for r in eng.profile_long(df, sum_active_flag=True).collect()}
    assert (flagged["all"].active_days, flagged["all"].active_pct) == (2, 0.5)
    wide = eng.profile_wide(df).first()
    assert wide.p1_active_days is None and wide.p0_active_days == 4


def test_approx_daily_distinct_within_bounds(spark, odd_dir):
    est = {r.date: r for r in rp.approx_daily_distinct_subscribers(spark, odd_dir).collect()}
    con = duckdb.connect()
    exact = con.sql(f"""SELECT date, count(DISTINCT subid) AS s,
                        count(DISTINCT subid) FILTER (WHERE app_opens <> 0) AS a
                        FROM read_parquet('{odd_dir}/engagement.parquet') GROUP BY date""").fetchall()
    assert len(exact) == len(est)
    for d, s, a in exact:
        for true, got in ((s, est[d].subscribers_est), (a, est[d].active_est)):
            if true < 100:
                assert got == true
            else:
                assert abs(got - true) <= 0.05 * true


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    base = bases.load_modelling_base(spark, odd_dir).select("plan_type", "appopen_count").collect()
    groups = {}
    for r in base:
        groups.setdefault(r.plan_type, []).append(r.appopen_count)
    out = rp.approx_engagement_quantiles(spark, odd_dir).collect()
    assert len(out) == len(groups)
    import math
    for r in out:
        vals = sorted(groups[r.plan_type])
        n = len(vals)
        assert r.subscribers == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "value must occur in the group"
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_subscribers_never_pass_through_the_driver(spark, small_dir):
    base = bases.load_modelling_base(spark, small_dir)
    clusters = base.select("subid", F.lit(0).alias("cluster"))
    for out in (base.select("subid"), seg.segment_summary(base, clusters)):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_window_stats_keep_totals_in_memory_not_rows(spark, small_dir):
    plan = rp.engagement_window_stats(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan and "Broadcast" not in plan
