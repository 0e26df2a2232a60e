"""A table of mergeable partial rows that grows batch by batch and survives a stop at any point.

Each run writes its rows to a folder of its own and then publishes it: one more row in the
``versions`` table, a single file, names all folders that make up the table. Readers take the latest
version only, so a run that stopped before that leaves nothing behind, however many of its files
were written. Once there are many folders, they are folded into one, with a row per key.

One run at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_RUNS = 32
VERSION = "version long, runs array<string>, folded string"


class PartialTable:
    """Rows with a ``batch`` id at ``path``; ``merge`` combines rows of one key, in any order and grouping.

    ``merge`` takes and returns the columns other than ``batch``.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], most_runs: int = MOST_RUNS):
        self.spark, self.path, self.merge, self.most_runs = spark, path, merge, most_runs

    def _latest(self) -> tuple:
        """(number, run folders, highest batch id folded) of the version that counts."""
        try:
            versions = self.spark.read.schema(VERSION).parquet(f"{self.path}/versions")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, [], None
        return versions.orderBy(F.desc("version")).first() or (0, [], None)

    def _write(self, rows: DataFrame, applied: DataFrame | None = None) -> str:
        """Write rows and the batches they came with, by default those named in the rows."""
        run = f"{self.path}/runs/{uuid.uuid4().hex}"
        rows.write.parquet(f"{run}/rows")
        if applied is None:
            applied = self.spark.read.schema(rows.schema).parquet(f"{run}/rows").select("batch").distinct()
        applied.write.parquet(f"{run}/batches")
        return run

    def _publish(self, number: int, runs: list, folded: str | None) -> None:
        version = self.spark.createDataFrame([(number, runs, folded)], VERSION)
        version.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def add(self, partials: DataFrame) -> None:
        """Add the rows of all batches that the table lacks; a null batch id is a batch of its own, ''."""
        partials = partials.withColumn("batch", F.coalesce("batch", F.lit("")))
        number, runs, folded = self._latest()
        if runs:
            applied = self.spark.read.schema("batch string").parquet(*[f"{r}/batches" for r in runs])
            partials = partials.join(applied, "batch", "left_anti")
        run = self._write(partials)
        runs = [*runs, run]
        self._publish(number + 1, runs, folded)
        if len(runs) > self.most_runs:
            self._fold(number + 2, runs, partials.schema)

    def _fold(self, number: int, runs: list, schema) -> None:
        applied = self.spark.read.schema("batch string").parquet(*[f"{r}/batches" for r in runs]).distinct()
        rows = self.spark.read.schema(schema).parquet(*[f"{r}/rows" for r in runs])
        merged = self.merge(rows.drop("batch")).withColumn("batch", F.lit(None).cast("string")).select(*rows.columns)
        last = applied.agg(F.max("batch")).first()[0]
        self._publish(number, [self._write(merged, applied)], last)

    def rows(self, upto: str | None = None) -> DataFrame:
        """One row per key, over all batches or those up to an id.

        The table as of a batch is known only from the last fold on.
        """
        _, runs, folded = self._latest()
        rows = self.spark.read.parquet(*[f"{r}/rows" for r in runs])
        if upto is not None:
            if folded is not None and upto < folded:
                raise ValueError(f"batches up to {folded} are folded; the table as of {upto} is no longer known")
            rows = rows.where(F.col("batch").isNull() | (F.col("batch") <= upto))
        return self.merge(rows.drop("batch"))
