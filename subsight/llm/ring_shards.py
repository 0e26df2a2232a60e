"""Even shards by consistent hashing with virtual nodes and bounded loads.

Ids hash onto a ring on which every shard owns several arcs. A shard takes no more than its
capacity; what its arcs hold beyond that continues clockwise to the next shard with room, so
shards stay balanced while most ids stay where plain hashing puts them.

Only counts are gathered to decide this: rows are counted per part of a cell of the ring, an arc's
rows are ranked by part and then within it, and the few hundred arcs (a number set by parameters, not by
data) are cut into rank ranges, each with its shard. A part holds a small share of the rows, so
no task ranks a whole shard.
"""

from __future__ import annotations

import math
import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.llm.corpus import read_table, small_table

# Arcs start at one of 2**12 marks; cells subdivide the marks as tables grow.
MARK_BITS = 12
ROWS_PER_CELL = 500_000
PARTS_OF_CELL = 16


def ring_owners(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(mark, shard) of every arc's start in ring order; more shards leave earlier starts in place."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            mark = zlib.crc32(f"shard {shard} node {node}".encode()) % (1 << MARK_BITS)
            while mark in taken:
                mark = (mark + 1) % (1 << MARK_BITS)
            taken[mark] = shard
    return sorted(taken.items())


def fill_arcs(counts: list[int], owners: list[int], capacity: list[int]) -> list[dict]:
    """Cut every arc's ranks into ranges with a shard; total capacity must cover the rows.

    Owners fill up first, in ring order; ranks beyond an owner's capacity go clockwise.
    """
    room, slots, left = list(capacity), [0] * len(capacity), []
    ranges = []

    def place(arc, first, wanted, shard):
        taken = min(wanted, room[shard])
        if taken:
            ranges.append({"arc": arc, "first_rank": first, "last_rank": first + taken - 1,
                           "shard": shard, "first_slot": slots[shard]})
            room[shard] -= taken
            slots[shard] += taken
        return taken

    for arc, (count, owner) in enumerate(zip(counts, owners)):
        left.append(place(arc, 0, count, owner))
    for arc, count in enumerate(counts):
        step = arc
        while left[arc] < count:
            step = (step + 1) % len(owners)
            left[arc] += place(arc, left[arc], count - left[arc], owners[step])
    return ranges


def assign_shards(rows: DataFrame, id_col: str, shards: int, virtual_nodes: int = 32,
                  slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    No shard holds more than ``1 + slack`` times the mean, rounded up; with no slack, shard sizes
    differ by one row at most. Rows that share an id, or have none, start at the same place on the
    ring. Existing columns called shard or slot are replaced; an empty table stays empty.
    """
    total = rows.count()
    bits = MARK_BITS + max(0, math.ceil(math.log2(max(1, total / ROWS_PER_CELL / (1 << MARK_BITS)))))
    arcs = ring_owners(shards, virtual_nodes)
    # Marks before the first arc's start belong to the last arc.
    arc_of_mark, arc = [], len(arcs) - 1
    starts = {mark: i for i, (mark, _) in enumerate(arcs)}
    for mark in range(1 << MARK_BITS):
        arc = starts.get(mark, arc)
        arc_of_mark.append(arc)

    # Rows travel as one column, so theirs can have any name.
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    comparable = [F.col(c) for c in kept if rows.schema[c].dataType.typeName() not in ("map", "variant")]
    cell = F.shiftrightunsigned(F.xxhash64(id_col), 64 - bits)
    # Rows of one very frequent id share a cell; its parts spread them over tasks by their other columns.
    part = F.pmod(F.xxhash64(*comparable), F.lit(PARTS_OF_CELL))
    placed = rows.select(F.struct(*kept).alias("row"), F.struct(cell.alias("cell"), part.alias("part")).alias("place"),
                         F.struct(F.xxhash64(id_col), *comparable).alias("order"))

    cells = placed.groupBy("place").agg(F.count("*").alias("n"))
    mark = F.shiftright("place.cell", bits - MARK_BITS).cast("int")
    cells = cells.withColumn("arc", F.element_at(F.lit(arc_of_mark), mark + 1))
    earlier = Window.partitionBy("arc").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    counts = [0] * len(arcs)
    for r in cells.groupBy("arc").agg(F.sum("n").alias("n")).collect():
        counts[r["arc"]] = r["n"]
    if slack:
        capacity = [math.ceil((1 + slack) * total / shards)] * shards
    else:
        capacity = [total // shards + (s < total % shards) for s in range(shards)]
    ranges = small_table(rows.sparkSession, fill_arcs(counts, [s for _, s in arcs], capacity),
                         "arc int, first_rank bigint, last_rank bigint, shard int, first_slot bigint")

    in_place = F.row_number().over(Window.partitionBy("place").orderBy("order")) - 1
    ranked = placed.withColumn("in_place", in_place).join(cells, "place").withColumn("rank", F.col("before") + F.col("in_place"))
    # At most two ranges per arc and one more per shard that fills up.
    return ranked.join(F.broadcast(ranges), "arc").where("rank BETWEEN first_rank AND last_rank").select(
        "row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard and its place in it; shards hold equally many documents."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(docs, "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
