"""Declared schemas of the four input tables.

Jobs read with these schemas instead of inferring them, so a changed file is
caught at read time and every column keeps its type through CSV hand-overs.
"""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _struct(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


SUBSCRIBERS = _struct([
    ("subid", LongType()),
    ("package_type", StringType()),
    ("num_weekly_services_utilized", DoubleType()),
    ("preferred_genre", StringType()),
    ("intended_use", StringType()),
    ("weekly_consumption_hour", DoubleType()),
    ("num_ideal_streaming_services", DoubleType()),
    ("age", DoubleType()),
    ("male_TF", BooleanType()),
    ("country", StringType()),
    ("attribution_technical", StringType()),
    ("attribution_survey", StringType()),
    ("op_sys", StringType()),
    ("months_per_bill_period", DoubleType()),
    ("plan_type", StringType()),
    ("monthly_price", DoubleType()),
    ("discount_price", DoubleType()),
    ("account_creation_date", TimestampNTZType()),
    ("trial_end_date", TimestampNTZType()),
    ("initial_credit_card_declined", BooleanType()),
    ("join_fee", DoubleType()),
    ("language", StringType()),
    ("paid_TF", BooleanType()),
    ("refund_after_trial_TF", BooleanType()),
    ("payment_type", StringType()),
    ("retarget_TF", BooleanType()),
    ("revenue_net", DoubleType()),
    ("cancel_before_trial_end", BooleanType()),
    ("creation_until_cancel_days", DoubleType()),
])

SERVICE_RECORDS = _struct([
    ("subid", LongType()),
    ("customer_service_rep_id", LongType()),
    ("num_trial_days", IntegerType()),
    ("billing_channel", StringType()),
    ("account_creation_date", TimestampNTZType()),
    ("trial_completed_TF", BooleanType()),
    ("revenue_net_1month", DoubleType()),
    ("payment_period", IntegerType()),
    ("last_payment", TimestampNTZType()),
    ("next_payment", TimestampNTZType()),
    ("cancel_date", TimestampNTZType()),
    ("renew", BooleanType()),
    ("row_seq", LongType()),
])

ENGAGEMENT = _struct([
    ("subid", LongType()),
    ("date", DateType()),
    ("app_opens", LongType()),
    ("cust_service_mssgs", LongType()),
    ("num_videos_completed", LongType()),
    ("num_videos_more_than_30_seconds", LongType()),
    ("num_videos_rated", LongType()),
    ("num_series_started", LongType()),
    ("payment_period", IntegerType()),
    ("ingested_at", TimestampNTZType()),
])

# The spend sheet has one double column per paid channel. Channel columns
# are not fixed, so only the month column is declared; the rest are read as
# found and must be numeric.
AD_SPEND_KEY = StructField("date", TimestampNTZType(), True)

# Names of the six daily usage measures, in table order.
MEASURES = ["app_opens", "cust_service_mssgs", "num_videos_completed",
            "num_videos_more_than_30_seconds", "num_videos_rated", "num_series_started"]

# Short feature prefixes used in the engagement profile, one per measure above.
MEASURE_PREFIX = {
    "app_opens": "appopen",
    "cust_service_mssgs": "msg",
    "num_videos_completed": "vd_complt",
    "num_videos_more_than_30_seconds": "vd_30s",
    "num_videos_rated": "vd_rated",
    "num_series_started": "srs_start",
}

SCHEMAS = {
    "subscribers": SUBSCRIBERS,
    "service_records": SERVICE_RECORDS,
    "engagement": ENGAGEMENT,
}
