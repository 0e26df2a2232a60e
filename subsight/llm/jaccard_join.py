"""Documents whose sets of word n-grams are alike, by a join in Jaccard's metric space.

Jaccard distance is a metric, so a few pivots, chosen far apart, split a group of documents into
Voronoi regions: each document belongs to its nearest pivot, or to a region of the rest if all are
far. The triangle inequality tells in which other regions it may have a partner, and it is copied
there. Regions are split the same way until they are small; every pair that is left is compared
exactly. Large regions are split by a shuffle, those that fit a task within it. A region whose
documents are all near each other cannot be split; it is joined in blocks, pair by pair.

Unrelated texts are all at a distance near one from each other and from any pivot, where the
inequality rules nothing out. So documents are first grouped with those they could be near, by
MinHash bands. These miss a pair that shares 85 % of its shingles once in a hundred million times,
and one that shares 80 % three times in a million. Documents with equal sets are represented by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subsight.llm.components import connected_components
from subsight.llm.corpus import read_table
from subsight.llm.shingles import chunks, mix, ngrams, text_buffers, text_ngrams, word_hashes
from subsight.session import save_table

BANDS, ROWS = 32, 5
BLOCK_DOCS = 512
SMALL_REGION, PIVOTS = 32, 8
# Pivots are chosen among so many documents of a region. A document further from all of them than
# RADIUS times the join's threshold belongs to the rest.
PIVOT_SAMPLE, RADIUS = 64, 1.5
# A copy is marked with the level of the split that made it, in one bit of a whole number.
MOST_LEVELS = 60
_SALTS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).reshape(2, -1)


def _signatures(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Size and fingerprint of each text's set of n-grams, and its MinHash bands."""
    for batch in batches:
        data, offsets = text_buffers(batch["text"])
        sizes, prints, bands = [], [], []
        for row, stop in chunks(offsets):
            sets = list(ngrams(*word_hashes(data, offsets[row:stop + 1]), n))
            own = np.array([len(s) for s in sets])
            full = np.flatnonzero(own)
            joined = np.concatenate(sets)
            firsts = (np.cumsum(own) - own)[full]
            both = np.zeros((len(sets), 2), np.uint64)
            found = np.zeros((len(sets), BANDS), np.uint64)
            if len(full):
                for i, salt in enumerate(_SALTS[:, 0]):
                    both[full, i] = np.add.reduceat(mix(joined ^ salt), firsts)
                for i, (salt, factor) in enumerate(_SALTS.T):
                    smallest = np.minimum.reduceat((joined ^ salt) * (factor | np.uint64(1)), firsts)
                    found[full, i // ROWS] = mix(found[full, i // ROWS] * np.uint64(31) + smallest)
            sizes.append(own)
            prints.append(both)
            bands.append(found)
        bands = np.concatenate(bands).view(np.int64)
        prints = np.concatenate(prints).view(np.int64)
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"], "n_shingles": pa.array(np.concatenate(sizes), pa.int64()),
            "print_a": prints[:, 0], "print_b": prints[:, 1],
            "bands": pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())})


class Region:
    """Sets of n-grams whose distances to any one of them take a single pass over their members."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.words, self.members = np.unique(np.concatenate(sets), return_inverse=True)
        self.percent, self.reach = percent, 1 - percent / 100
        self.links: list[tuple[int, int]] = []

    def shared(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Numbers of n-grams that the pivot shares with others."""
        marks = np.zeros(len(self.words), np.int64)
        marks[self.members[self.firsts[pivot]:self.firsts[pivot] + self.sizes[pivot]]] = 1
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.firsts[others] - ends + sizes, sizes)
        return np.add.reduceat(marks[self.members[at]], ends - sizes)

    def distances(self, pivot: int, others: np.ndarray) -> np.ndarray:
        shared = self.shared(pivot, others)
        return 1 - shared / (self.sizes[pivot] + self.sizes[others] - shared)

    def far_apart(self, docs: np.ndarray) -> np.ndarray:
        """Pivots among these documents: each is the one furthest from those before it."""
        pivots, nearest = [docs[0]], self.distances(docs[0], docs)
        while len(pivots) < PIVOTS and nearest.max() > 2 * self.reach:
            pivots.append(docs[nearest.argmax()])
            nearest = np.minimum(nearest, self.distances(pivots[-1], docs))
        return np.array(pivots)

    def split(self, pivots: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Home region of every document, and by region and document who is in it.

        The last region is the rest. Documents are copied to earlier regions only, so two partners
        meet in the earlier one of their homes.
        """
        away, far = np.array([self.distances(p, docs) for p in pivots]), RADIUS * self.reach
        nearest = away.min(axis=0)
        home = np.where(nearest <= far, away.argmin(axis=0), len(pivots))
        # Someone at home there is no further from that pivot than from any other, nor than ``far``.
        window = np.where(nearest <= far, np.minimum(nearest + 2 * self.reach, far + self.reach), far + self.reach)
        order = np.arange(len(pivots) + 1)[:, None]
        # The slack covers rounding; copies that are not needed cost time, never links.
        copied = (np.vstack([away, np.full(len(docs), np.inf)]) <= window + 1e-9) & (order < home)
        return home, copied | (order == home)

    def join(self, docs: np.ndarray) -> None:
        """Find all links among these documents, some of them more than once."""
        if len(docs) > SMALL_REGION:
            _, regions = self.split(self.far_apart(docs[:PIVOT_SAMPLE]), docs)
            if splits(regions.sum(axis=1), len(docs)):
                for region in regions:
                    if region.sum() > 1:
                        self.join(docs[region])
                return
        for i, pivot in enumerate(docs[:-1]):
            others = docs[i + 1:]
            shared = self.shared(pivot, others)
            union = self.sizes[pivot] + self.sizes[others] - shared
            self.links += [(int(pivot), int(o)) for o in others[100 * shared >= self.percent * union]]


def splits(sizes, docs):
    """Whether regions of these sizes (the numbers, or a column of them) are worth a split of ``docs``."""
    largest, total = (sizes.max(), sizes.sum()) if isinstance(sizes, np.ndarray) else sizes
    return (largest < 0.9 * docs) & (total < 1.5 * docs)


def _choose_pivots(table: pa.Table, n: int, percent: int) -> pa.Table:
    """The documents of a region's sample that are to be its pivots."""
    region = Region(list(text_ngrams(table["text"].combine_chunks(), n)), percent)
    pivots = region.far_apart(np.arange(len(table)))
    return pa.table({"region": table["region"].take(pivots), "text": table["text"].take(pivots)})


def _place(n: int, percent: int, level: int) -> Callable[[pa.Table], pa.Table]:
    """What finds the new regions of some documents of a region; rows without an id are the pivots."""
    return lambda table: _place_all(table, n, percent, level)


def _place_all(table: pa.Table, n: int, percent: int, level: int) -> pa.Table:
    region = Region(list(text_ngrams(table["text"].combine_chunks(), n)), percent)
    pivot = table["id"].is_null().to_numpy()
    docs = np.flatnonzero(~pivot)
    home, regions = region.split(np.flatnonzero(pivot), docs)
    new, doc = np.nonzero(regions)
    old = table["region"][0].as_py()
    return pa.table({"old": pa.array([old] * len(doc)), "region": pa.array([f"{old}/{r}" for r in new]),
                     "id": table["id"].take(docs[doc]), "copies": table["copies"].take(docs[doc]),
                     "copied": table["copied"].to_numpy()[docs[doc]] | np.where(new == home[doc], 0, 1 << level)})


def split_regions(texts: DataFrame, groups: DataFrame, n: int, percent: int) -> DataFrame:
    """(region, id, copies, copied, docs): ``groups`` split until regions fit a task or can't be split.

    ``copied`` has a bit for each split that copied the document to where it is. Two documents with
    a common bit also meet elsewhere.
    """
    def sized(regions: DataFrame) -> DataFrame:
        counts = regions.groupBy("region").agg(F.count("*").alias("docs"))
        return save_table(regions.join(counts, "region").select("region", "id", "copies", "copied", "docs"), "regions")

    regions = sized(groups.select(F.col("component").cast("string").alias("region"), "id", "copies", F.lit(0).cast("bigint").alias("copied")))
    done, large = regions.where(F.col("docs") <= BLOCK_DOCS), regions.where(F.col("docs") > BLOCK_DOCS)
    for level in range(MOST_LEVELS):
        if large.isEmpty():
            break
        nth = F.row_number().over(Window.partitionBy("region").orderBy(F.xxhash64("id"), "id"))
        sample = large.withColumn("nth", nth).where(F.col("nth") <= PIVOT_SAMPLE)
        pivots = texts.join(sample, "id").select("region", "text").groupBy("region").applyInArrow(
            lambda t: _choose_pivots(t, n, percent), "region string, text string")
        # The pivots are copied to every part of their region.
        parts = F.ceil(F.col("docs") / BLOCK_DOCS).cast("int")
        part = F.pmod(F.xxhash64("id"), parts).cast("int")
        members = texts.hint("merge").join(large, "id").select("region", part.alias("part"), "id", "text", "copies", "copied")
        everywhere = large.select("region", part.alias("part")).distinct().join(pivots, "region").select(
            "region", "part", F.lit(None).cast("bigint").alias("id"), "text", F.lit(0).cast("bigint").alias("copies"), F.lit(0).cast("bigint").alias("copied"))
        placed = save_table(members.unionByName(everywhere).groupBy("region", "part").applyInArrow(
            _place(n, percent, level), "old string, region string, id bigint, copies bigint, copied bigint"), "placed")
        # A region that hardly gets smaller stays whole.
        sizes = placed.groupBy("old", "region").agg(F.count("*").alias("docs"))
        before = large.groupBy(F.col("region").alias("old")).agg(F.count("*").alias("before"))
        split = save_table(sizes.groupBy("old").agg(F.max("docs").alias("largest"), F.sum("docs").alias("total")).join(before, "old").where(
            splits((F.col("largest"), F.col("total")), F.col("before"))).select("old"), "split_regions")
        done = done.unionByName(large.join(split.withColumnRenamed("old", "region"), "region", "left_anti"))
        regions = sized(placed.join(split, "old", "left_semi"))
        done = done.unionByName(regions.where(F.col("docs").between(2, BLOCK_DOCS)))
        large = regions.where(F.col("docs") > BLOCK_DOCS)
    return done.unionByName(large)


def _spanning(links: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """Links enough to connect whatever all of them connect."""
    root, kept = list(range(size)), []

    def top(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in links:
        x, y = top(a), top(b)
        if x != y:
            root[y] = x
            kept.append((a, b))
    return kept


def _join_blocks(table: pa.Table, n: int, percent: int) -> pa.Table:
    """Links enough to connect what belongs together, and per id (``b`` is null) its number of partners."""
    ids, blocks, copies, copied = (table[c].to_numpy() for c in ("id", "block", "copies", "copied"))
    region = Region(list(text_ngrams(table["text"].combine_chunks(), n)), percent)
    region.join(np.arange(len(ids)))
    # Overlapping regions find a link again.
    links = np.unique(np.array(region.links, np.int64).reshape(-1, 2) @ np.array([len(ids), 1]))
    a, b = links // len(ids), links % len(ids)
    elsewhere = copied[a] & copied[b] != 0
    a, b = a[~elsewhere], b[~elsewhere]
    if table["low"][0] != table["high"][0]:  # links within a block are counted where it meets itself
        across = blocks[a] != blocks[b]
        a, b = a[across], b[across]
    partners = np.zeros(len(ids), np.int64)
    np.add.at(partners, a, copies[b])
    np.add.at(partners, b, copies[a])
    linked = np.flatnonzero(partners)
    kept = np.array(_spanning(list(zip(a.tolist(), b.tolist())), len(ids)), np.int64).reshape(-1, 2)
    return pa.table({"a": np.concatenate([ids[kept[:, 0]], ids[linked]]),
                     "b": pa.array([*ids[kept[:, 1]].tolist(), *[None] * len(linked)], pa.int64()),
                     "partners": np.concatenate([np.zeros(len(kept), np.int64), partners[linked]])})


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                   percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, n_links) per row: documents linked directly or through others.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Two documents link when
    at least ``percent`` of all their distinct n-word shingles occur in both; a text of fewer words
    is one shingle, and one without words, or null, links with nothing. A component is named by
    its smallest id; ``n_links`` counts the other rows that a document links with directly. Ids are
    whole numbers, one text each: rows that repeat an id and text come back as often, and a row
    without an id has no component but its own, null. Other columns are ignored; an empty table
    gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sets = save_table(rows.mapInArrow(lambda b: _signatures(b, n), (
        "id bigint, n_shingles bigint, print_a bigint, print_b bigint, bands array<bigint>")), "shingle_sets")
    alike = ["n_shingles", "print_a", "print_b"]
    classes = save_table(sets.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*alike).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")), "shingle_classes")

    cells = classes.select("first_id", F.posexplode("bands").alias("band", "value"))
    shared = save_table(cells.groupBy("band", "value").agg(
        F.min("first_id").alias("a"), F.count("*").alias("docs")).where("docs > 1").drop("docs"), "shared_bands")
    groups = connected_components(cells.join(shared, ["band", "value"]).select("a", F.col("first_id").alias("b")))

    copies = classes.select(F.col("first_id").alias("id"), "copies")
    groups = groups.join(copies.hint("merge"), "id")
    # The texts in groups, a small part of the corpus, are taken out of it once. Which table is the
    # smaller one depends on the corpus, so they are shuffled, not broadcast, at any size.
    texts = save_table(rows.hint("merge").join(groups.select("id"), "id").groupBy("id").agg(F.min("text").alias("text")), "grouped_texts")
    regions = split_regions(texts, groups, n, percent)
    blocks = F.ceil(F.col("docs") / BLOCK_DOCS).cast("int")
    placed = regions.select("id", "region", "copies", "copied", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"))
    # A block meets every block of its region, itself included, in a task of their own.
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    carried = ["id", "text", "region", "copies", "copied", "block"]
    meetings = texts.hint("merge").join(save_table(placed, "blocks"), "id").select(*carried, met).select(
        *carried, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    links = save_table(meetings.groupBy("region", "low", "high").applyInArrow(
        lambda t: _join_blocks(t, n, percent), "a bigint, b bigint, partners bigint"), "links")
    linked = connected_components(links.where("b IS NOT NULL").select("a", "b"))
    partners = links.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("partners").alias("partners"))

    # Whatever has a partner is linked, so both tables hold the same ids.
    linked = linked.join(partners, "id")
    named = save_table(classes.join(linked, classes["first_id"] == linked["id"], "left").select(
        *alike, F.coalesce("component", "first_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links")), "class_components")
    return sets.join(named, alike, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.when(F.col("id").isNotNull() & F.col("n_links").isNotNull(), F.col("n_links")).otherwise(0).alias("n_links"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share 85 % of their four-word shingles, and its direct links."""
    return similar_groups(read_table(spark, tables_dir, "documents"), n=4, percent=85)
