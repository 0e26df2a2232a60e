"""Incremental upserts: the engagement profile and the current billing status per subscriber.

Each delivered batch is reduced to one partial row per key and added to a table that also
records the batch id; the current table is the merge of the partials. Both merges are
associative (sums and extremes for the profile, a maximum for the status), so the merge over the
batches up to some id is the table as it was after that batch. All new batches are applied by
one Spark job and published together (see ``sources.partials``): a batch already in the table is
left out, and a run that stopped midway leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.operators import engagement as eng
from subsight.operators.records import current_status, latest_by, spread, status_rank
from subsight.session import fresh_dir
from subsight.sources import tables
from subsight.sources.partials import PartialTable


def upsert_profile(batches: DataFrame, table_path: str, upto: str | None = None) -> DataFrame:
    """Merge engagement batches (rows with a ``batch`` id) into the profile table; return it.

    Most subscribers have one row a day, so grouping a batch hardly shrinks it. Rows are spread
    first, which bounds what a task holds, and lie together by subscriber when the table is merged.
    """
    table = PartialTable(batches.sparkSession, table_path, eng.merge_partials)
    table.add(eng.profile_partials(spread(batches, "subid", "batch"), more_keys=("batch",)))
    return eng.profile_from_partials(table.rows(upto))


def upsert_status(batches: DataFrame, table_path: str, upto: str | None = None) -> DataFrame:
    """Keep, per subid, the service record of the highest payment period (then row_seq).

    A late row of an earlier period never replaces a later one, a missing
    period ranks lowest, and a re-delivered identical row changes nothing.
    """
    columns = [c for c in batches.columns if c != "batch"]
    table = PartialTable(batches.sparkSession, table_path, current_status)
    table.add(latest_by(batches, ["batch", "subid"], status_rank()))
    return table.rows(upto).select(*columns)


def engagement_profile_upsert(spark: SparkSession, base_dir: str, table_path: str | None = None,
                              upto: str | None = None) -> DataFrame:
    """Apply the engagement feed, batched by calendar day of arrival, to the profile table.

    Starts a new table unless ``table_path`` names one to go on with.
    """
    e = tables.engagement(spark, base_dir)
    batches = e.withColumn("batch", F.date_format(F.to_date("ingested_at"), "yyyy-MM-dd"))
    return upsert_profile(batches, table_path or fresh_dir(spark, "profile_upsert"), upto)


def subscriber_status_upsert(spark: SparkSession, base_dir: str, batch_rows: int = 1000,
                             table_path: str | None = None, upto: str | None = None) -> DataFrame:
    """Apply service records, delivered in row_seq order in ``batch_rows`` blocks, to the status table.

    Starts a new table unless ``table_path`` names one to go on with.
    """
    s = tables.service_records(spark, base_dir)
    batch = F.lpad(F.floor(F.col("row_seq") / F.lit(batch_rows)).cast("string"), 12, "0")
    return upsert_status(s.withColumn("batch", batch),
                         table_path or fresh_dir(spark, "status_upsert"), upto)
