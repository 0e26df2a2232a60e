"""Monthly figures and checks of the whole service population, from its billing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.functions.columns import year_month
from subsight.operators.calendar import every_month, month_of
from subsight.operators.records import current_status
from subsight.sources import tables

# A payment covers the month it is made in and the following ones.
MONTHS_PAID = 4


def subscriber_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers at the start of each month, those who joined and left in it, and those at its end.

    A cancellation dated before the sign-up counts in the sign-up's month.
    """
    people = current_status(tables.service_records(spark, base_dir)).where("account_creation_date IS NOT NULL").select(
        month_of("account_creation_date").alias("came"), month_of("cancel_date").alias("went"))
    left = F.when(F.col("went").isNotNull(), F.greatest("came", "went"))
    moves = people.select(F.inline(F.array(
        F.struct(F.col("came").alias("month"), F.lit(1).alias("joins"), F.lit(0).alias("leaves")),
        F.struct(left.alias("month"), F.lit(0).alias("joins"), F.lit(1).alias("leaves"))))).where("month IS NOT NULL")
    monthly = every_month(moves.groupBy("month").agg(F.sum("joins").alias("joined"), F.sum("leaves").alias("cancelled")))
    # One row per month from here on.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = monthly.withColumn("closing", F.sum(F.col("joined") - F.col("cancelled")).over(so_far))
    opening = F.col("closing") - F.col("joined") + F.col("cancelled")
    return balance.select(year_month("month").alias("month"), opening.alias("opening"), "joined", "cancelled", "closing",
                          F.try_divide("cancelled", opening + F.col("joined")).alias("churn_rate"))


def recurring_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paying subscribers and their revenue per month, and what was gained, lost and changed since the last.

    Where payments of a subscriber overlap, the latest counts. Each covered month is compared with
    the one before by adding it up under both its own and the next month, which takes no join.
    """
    paid = tables.service_records(spark, base_dir).where("last_payment IS NOT NULL").select(
        "subid", "last_payment", "row_seq", F.coalesce(F.nanvl("revenue_net_1month", F.lit(0.0)), F.lit(0.0)).alias("revenue"),
        F.explode(F.sequence(F.lit(0), F.lit(MONTHS_PAID - 1))).alias("later"))
    covered = paid.groupBy("subid", F.add_months(month_of("last_payment"), F.col("later")).alias("month")).agg(
        F.max_by("revenue", F.struct("last_payment", "row_seq")).alias("revenue"))
    compared = covered.select("subid", F.inline(F.array(
        F.struct("month", F.col("revenue").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast("double").alias("now"), F.col("revenue").alias("before"))
    ))).groupBy("subid", "month").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    now, before = F.col("now"), F.col("before")
    monthly = compared.groupBy("month").agg(
        F.count("now").alias("payers"), F.sum("now").alias("revenue"), F.sum(F.when(before.isNull(), now)).alias("gained"),
        F.sum(F.when(now.isNull(), before)).alias("lost"), F.sum(now - before).alias("changed"))
    # The month after the last covered one only holds what was lost then, and so does one without payers.
    last = monthly.where("payers > 0").agg(F.max("month").alias("last"))
    complete = every_month(monthly.join(last, F.col("month") <= F.col("last")).drop("last"))
    return complete.select(year_month("month").alias("month"), "payers", *[
        F.round(c, 2).alias(c) for c in ("revenue", "gained", "lost", "changed")])


def billing_history_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers whose records contradict each other: problem, records that show it and the first of them."""
    records = tables.service_records(spark, base_dir).select(
        "subid", "row_seq", "payment_period", "last_payment", "cancel_date").dropDuplicates(["row_seq"])
    # A subscriber has a record per payment period, so these windows stay small.
    own = Window.partitionBy("subid")
    period = F.col("payment_period")
    before = F.max("payment_period").over(own.orderBy("payment_period").rangeBetween(-1, -1))
    first = F.min("row_seq").over(Window.partitionBy("subid", "payment_period"))
    problems = {
        "paid after cancellation": F.col("last_payment") > F.min("cancel_date").over(own),
        "period skipped": (period > 0) & before.isNull(),
        "period repeated": period.isNotNull() & (F.col("row_seq") > first),
    }
    shown = records.select("subid", "row_seq", F.array_compact(F.array(*[
        F.when(found, F.lit(name)) for name, found in problems.items()])).alias("problems"))
    return shown.select("subid", "row_seq", F.explode("problems").alias("problem")).groupBy("subid", "problem").agg(
        F.count(F.lit(1)).alias("records"), F.min("row_seq").alias("first_row_seq"))
