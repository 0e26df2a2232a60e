"""The two analysis bases every downstream study starts from.

* Experiment base: subscribers on the tested plan family joined to their first
  service record, with a cleaned age and a revenue class.
* Modelling base: subscribers joined to their engagement profile and first
  service record, for all plans.

Both are joins on ``subid``. The first-record and profile aggregates come out
of their shuffles hash-partitioned on ``subid``, so the joins only need the
subscriber side shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.functions.columns import clean_age, plan_family, revenue_category
from subsight.operators.engagement import profile_wide, wide_feature_names
from subsight.operators.records import first_service_record, join_subscribers
from subsight.session import fresh_dir, save_table
from subsight.sources import schemas, tables

SUBSCRIBER_COLUMNS = [f.name for f in schemas.SUBSCRIBERS.fields]
SERVICE_COLUMNS = ["customer_service_rep_id", "num_trial_days", "billing_channel",
                   "account_creation_date_svc", "trial_completed_TF", "revenue_net_1month",
                   "last_payment", "next_payment", "cancel_date", "renew", "row_seq"]
# Columns of either base without the engagement profile.
BASE_COLUMNS = SUBSCRIBER_COLUMNS + SERVICE_COLUMNS + ["revenue_cat"]
# Columns of the full modelling base: subscriber, profile, service, revenue class.
MODELLING_COLUMNS = SUBSCRIBER_COLUMNS + wide_feature_names() + SERVICE_COLUMNS + ["revenue_cat"]


def _service_side(service_records: DataFrame) -> DataFrame:
    first = first_service_record(service_records)
    return (first.drop("payment_period")
            .withColumnRenamed("account_creation_date", "account_creation_date_svc"))


def _clean(df: DataFrame) -> DataFrame:
    return df.withColumns({"age": clean_age("age"),
                           "revenue_cat": revenue_category("revenue_net")})


def experiment_base(subscribers: DataFrame, service_records: DataFrame,
                    include: str = "uae", exclude: str = "7") -> DataFrame:
    """Subscribers on plans containing ``include`` but not ``exclude``, with their first record."""
    subs = subscribers.where(plan_family("plan_type", include, exclude))
    joined = join_subscribers(subs, _service_side(service_records))
    return _clean(joined).select(*BASE_COLUMNS)


def modelling_base(subscribers: DataFrame, engagement: DataFrame,
                   service_records: DataFrame) -> DataFrame:
    """All 114 columns: subscriber, 73 profile, service columns and revenue class."""
    profile = profile_wide(engagement)
    joined = join_subscribers(join_subscribers(subscribers, profile), _service_side(service_records))
    return _clean(joined).select(*MODELLING_COLUMNS)


def experiment_base_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the inputs, build the experiment base, write it and return the written table."""
    return save_table(load_experiment_base(spark, base_dir), "experiment_base", out_dir)


def modelling_base_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the full modelling base; return the written 114-column table."""
    return save_table(load_modelling_base(spark, base_dir), "modelling_base", out_dir)


def modelling_base_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the full modelling base and return it without its profile columns."""
    return modelling_base_table(spark, base_dir, out_dir).select(*BASE_COLUMNS)


def load_experiment_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """The experiment base as a lazy plan over the input tables."""
    return experiment_base(tables.subscribers(spark, base_dir),
                           tables.service_records(spark, base_dir))


def load_modelling_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelling base as a lazy plan over the input tables."""
    return modelling_base(tables.subscribers(spark, base_dir), tables.engagement(spark, base_dir),
                          tables.service_records(spark, base_dir))


def analysis_bases_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hand both bases over as CSV folders, read them back with their schemas and verify.

    The full modelling base (all 114 columns) and the experiment base are
    written with a header row and read back with the schema they were written
    with; any row that differs fails the job. Returns the read-back modelling
    base without its profile columns.
    """
    from subsight.sources.csv_io import differences, read_csv, write_csv
    root = out_dir or fresh_dir(spark, "bases_csv")
    checked = {}
    for name, table in (("modelling_base", modelling_base_table(spark, base_dir)),
                        ("experiment_base", experiment_base_job(spark, base_dir))):
        write_csv(table, f"{root}/{name}")
        back = read_csv(spark, f"{root}/{name}", table.schema)
        bad = differences(table, back)
        if bad:
            raise ValueError(f"{name}: {bad} rows differ after the CSV round trip")
        checked[name] = back
    return checked["modelling_base"].select(*BASE_COLUMNS)
