"""Connected components of a large graph by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.session import save_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of ``edges`` (a, b); a component is named by its smallest id.

    Each round points every node at the smallest id among itself and its neighbours and redraws
    the edges between the nodes pointed at, until none is left. Minimums combine before they are
    shuffled, and each round's tables are written, so a node with very many edges fills no task
    and a lost executor costs no earlier round.
    """
    edges = save_table(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        ends = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        target = save_table(ends.groupBy(F.col("a").alias("id")).agg(
            F.least(F.col("id"), F.min("b")).alias("target")), "targets")
        if labels is None:
            labels = target.select("id", F.col("target").alias("component"))
        else:
            moved = target.select(F.col("id").alias("component"), "target")
            labels = save_table(labels.join(moved, "component", "left").select(
                "id", F.coalesce("target", "component").alias("component")), "labels")
        redrawn = (edges.join(target.select(F.col("id").alias("a"), F.col("target").alias("new_a")), "a")
                   .join(target.select(F.col("id").alias("b"), F.col("target").alias("new_b")), "b")
                   .where("new_a <> new_b"))
        edges = save_table(redrawn.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                           .distinct(), "edges")
    return labels
