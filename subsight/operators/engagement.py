"""Per-subscriber engagement features.

The daily panel (subscriber x day) is reduced to one profile per subscriber:
lifetime usage plus the same usage inside each payment period. All features
are sums, counts, minima and maxima, so they aggregate map-side before the
single shuffle on ``subid``; a subscriber with a huge number of rows costs one
partial row per map task, not one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.columns import month_name
from subsight.sources.schemas import MEASURE_PREFIX, MEASURES

DEFAULT_PERIODS = (0, 1, 2, 3)

# Output order of the per-scope features (without the key columns).
SCOPE_FEATURES = ["duration", "active_days", "active_pct"] + [
    f"{MEASURE_PREFIX[m]}_{kind}" for m in MEASURES for kind in ("count", "avg")]
LIFETIME_FEATURES = SCOPE_FEATURES + ["start_month", "end_month"]
PERIOD_FEATURES = [f for f in SCOPE_FEATURES if f != "duration"]


def filled(engagement: DataFrame, keep=()) -> DataFrame:
    """Engagement with missing measures and payment periods read as 0."""
    return engagement.select(
        *keep, "subid", "date",
        F.coalesce(F.col("payment_period"), F.lit(0)).alias("payment_period"),
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in MEASURES])


def _active_flag() -> F.Column:
    return F.when(F.col("app_opens") != 0, F.lit(1)).otherwise(F.lit(0))


def _scope_aggs(cond=None, sum_active_flag: bool = False) -> list:
    """Aggregates of one scope; ``cond`` limits them to matching rows."""
    def pick(c):
        return c if cond is None else F.when(cond, c)

    rows = F.count(F.lit(1)) if cond is None else F.count_if(cond)
    active = F.sum(pick(_active_flag())).cast("bigint") if sum_active_flag else rows
    out = [rows.alias("n"), active.alias("active")]
    out += [F.sum(pick(F.col(m))).alias(f"s_{m}") for m in MEASURES]
    return out


def _scope_columns(prefix: str, n, active, sums: dict, with_duration: bool) -> list:
    cols = []
    if with_duration:
        cols.append(n.alias(f"{prefix}duration"))
    cols.append(active.alias(f"{prefix}active_days"))
    cols.append(F.try_divide(active.cast("double"), n.cast("double")).alias(f"{prefix}active_pct"))
    for m in MEASURES:
        p = MEASURE_PREFIX[m]
        cols.append(sums[m].alias(f"{prefix}{p}_count"))
        cols.append(F.try_divide(sums[m].cast("double"), n.cast("double")).alias(f"{prefix}{p}_avg"))
    return cols


def profile_partials(engagement: DataFrame, periods=DEFAULT_PERIODS,
                     sum_active_flag: bool = False, more_keys=()) -> DataFrame:
    """Mergeable per-(subid, period) partials: row count, active days, sums, date range.

    Partials of two sets of rows combine by summing counts and sums and taking
    the extreme dates, which is what incremental upserts rely on. ``more_keys``
    names columns to keep apart, such as the batch a row came with.
    """
    e = filled(engagement, more_keys)
    period_tag = F.when(F.col("payment_period").isin(list(periods)),
                        F.concat(F.lit("p"), F.col("payment_period").cast("string")))
    scoped = (e.select("*", F.explode(F.array(F.lit("all"), period_tag)).alias("period"))
              .where(F.col("period").isNotNull()))
    return scoped.groupBy(*more_keys, "subid", "period").agg(
        *_scope_aggs(sum_active_flag=sum_active_flag),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partials that share a subid and period."""
    return partials.groupBy("subid", "period").agg(
        F.sum("n").alias("n"), F.sum("active").alias("active"),
        *[F.sum(f"s_{m}").alias(f"s_{m}") for m in MEASURES],
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def profile_from_partials(agg: DataFrame) -> DataFrame:
    """The profile columns (see ``profile_long``) from partials."""
    is_all = F.col("period") == F.lit("all")
    sums = {m: F.col(f"s_{m}") for m in MEASURES}
    return agg.select(
        "subid", "period",
        *_scope_columns("", F.col("n"), F.col("active"), sums, with_duration=True),
        F.when(is_all, month_name("first_date")).alias("start_month"),
        F.when(is_all, month_name("last_date")).alias("end_month"))


def profile_long(engagement: DataFrame, periods=DEFAULT_PERIODS,
                 sum_active_flag: bool = False) -> DataFrame:
    """One row per (subid, period): period 'all' and 'p0'...'p3'.

    Every row counts, repeats included; missing measures and payment periods
    count as 0. A subscriber gets no row for a period without rows, and
    periods outside ``periods`` only feed 'all'. ``active_days`` equals the
    row count, as in the original analysis (its active flag was counted, not
    summed); ``sum_active_flag=True`` counts only days with app opens instead.
    start_month and end_month are set on 'all' rows only.
    """
    return profile_from_partials(profile_partials(engagement, periods, sum_active_flag))


def profile_wide(engagement: DataFrame, periods=DEFAULT_PERIODS,
                 sum_active_flag: bool = False) -> DataFrame:
    """One row per subid: 17 lifetime features and 14 per period (73 in all).

    Period features are ``p{k}_...`` and are NULL when the subscriber has no
    row in that period, matching a left join of per-period profiles. Computed
    as one conditional aggregation, so it costs a single shuffle.
    """
    e = filled(engagement)
    aggs = _scope_aggs(sum_active_flag=sum_active_flag)
    aggs += [F.min("date").alias("first_date"), F.max("date").alias("last_date")]
    for k in periods:
        cond = F.col("payment_period") == F.lit(k)
        rows = F.count_if(cond)
        active = (F.sum(F.when(cond, _active_flag())).cast("bigint")
                  if sum_active_flag else rows)
        aggs += [rows.alias(f"p{k}__n"), active.alias(f"p{k}__active")]
        aggs += [F.sum(F.when(cond, F.col(m))).alias(f"p{k}__s_{m}") for m in MEASURES]
    agg = e.groupBy("subid").agg(*aggs)

    cols = ["subid"]
    cols += _scope_columns("", F.col("n"), F.col("active"),
                           {m: F.col(f"s_{m}") for m in MEASURES}, with_duration=True)
    cols += [month_name("first_date").alias("start_month"),
             month_name("last_date").alias("end_month")]
    for k in periods:
        n = F.nullif(F.col(f"p{k}__n"), F.lit(0))
        active = F.when(n.isNotNull(), F.col(f"p{k}__active"))
        sums = {m: F.col(f"p{k}__s_{m}") for m in MEASURES}
        cols += _scope_columns(f"p{k}_", n, active, sums, with_duration=False)
    return agg.select(*cols)


def wide_feature_names(periods=DEFAULT_PERIODS) -> list:
    """Names of the wide profile columns, in order (without subid)."""
    names = list(LIFETIME_FEATURES)
    for k in periods:
        names += [f"p{k}_{f}" for f in PERIOD_FEATURES]
    return names


def subscriber_totals(engagement: DataFrame) -> DataFrame:
    """Per subid: row count, total and mean per row of every measure (missing counts as 0)."""
    totals = engagement.groupBy("subid").agg(
        F.count(F.lit(1)).alias("sub_rows"),
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(f"{MEASURE_PREFIX[m]}_sum") for m in MEASURES])
    columns = ["subid", "sub_rows"]
    for m in MEASURES:
        p = MEASURE_PREFIX[m]
        columns += [f"{p}_sum", (F.col(f"{p}_sum") / F.col("sub_rows")).alias(f"{p}_avg")]
    return totals.select(*columns)


def with_totals(engagement: DataFrame, totals: DataFrame) -> DataFrame:
    """Every engagement row with its subscriber's row of ``subscriber_totals``.

    A join, not a window: a window would hold all rows of a subscriber in one task. A task keeps
    its share of the totals in memory, while the engagement rows pass by unsorted.
    """
    return engagement.join(totals.hint("shuffle_hash"), "subid", "inner").select(
        *engagement.columns, *[c for c in totals.columns if c != "subid"])


def first_last(engagement: DataFrame) -> DataFrame:
    """Per subid: earliest and latest activity date, their span and distinct dates."""
    agg = engagement.groupBy("subid").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("active_dates"))
    return agg.select(
        "subid", "first_date", "last_date",
        (F.date_diff("last_date", "first_date") + F.lit(1)).cast("int").alias("span_days"),
        "active_dates",
        month_name("first_date").alias("start_month"),
        month_name("last_date").alias("end_month"))
