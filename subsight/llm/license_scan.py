"""Licence notices in texts, found by MinHash bands and verified by exact containment.

Texts are read as runs of letters, so version numbers and punctuation do not matter. Windows as
long as a template slide over every text; windows and templates that agree in any of their MinHash
bands are compared: a template counts as found if the stretch around the window holds enough of
its five-word shingles. A window without any shingle of a template cannot match, so none is made
there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.corpus import read_table, small_table

SHINGLE = 5
CONTAINED = 0.8
# One hash a band: a window that overlaps a template by half is missed once in 2**20 times.
BANDS = 20

# Notices by the licence's SPDX name or family: what authors write about their work, the headers of
# source files and, of each licence's own text, a passage that no other licence shares.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "under the terms of the Apache License",
        "released under the Apache License",
        "distributed under the Apache License",
        "\"License\" shall mean the terms and conditions for use, reproduction, and distribution as defined by "
        "Sections 1 through 9 of this document"),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "distributed under the MIT License",
        "available under the MIT License",
        "under the terms of the MIT License",
        "governed by an MIT-style license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3",
        "licensed under the GNU General Public License",
        "released under the GNU General Public License",
        "distributed under the GNU General Public License",
        "under the terms of the GNU General Public License",
        "You should have received a copy of the GNU General Public License along with this program",
        "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change"),
    "LGPL": (
        "licensed under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License",
        "under the terms of the GNU Library General Public License",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
        "the GNU General Public License",
        "This license, the Lesser General Public License, applies to some specially designated software packages"),
    "AGPL": (
        "licensed under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software"),
    "BSD": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
        "Licensed under the BSD License",
        "released under the BSD License",
        "distributed under the BSD License",
        "under the terms of the BSD License",
        "licensed under the 3-Clause BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "licensed under the Mozilla Public License",
        "under the terms of the Mozilla Public License",
        "\"Covered Software\" means Source Code Form to which the initial Contributor has attached the notice in Exhibit A"),
    "ISC": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",),
    "CC-BY": (
        "licensed under a Creative Commons Attribution 4.0 International License",
        "licensed under the Creative Commons Attribution 4.0 International License",
        "the terms and conditions of this Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "under the Creative Commons Attribution-ShareAlike License",
        "Licensed under CC BY-SA 4.0",
        "the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "under the Creative Commons Attribution-NonCommercial License",
        "the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of "
        "Affirmer's Copyright and Related Rights"),
}


def _with_shingles(rows: DataFrame, text_col: str) -> DataFrame:
    """Add ``shingles``: hashes of all runs of five words, in order."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), "[^a-z]+"), lambda w: w != "")
    # The words are a column of their own, so they are not split anew for every shingle.
    return rows.withColumn("words", words).withColumn("shingles", F.transform(
        F.when(F.size("words") >= SHINGLE, F.sequence(F.lit(1), F.size("words") - SHINGLE + 1)).otherwise(
            F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.element_at("words", i + k) for k in range(SHINGLE)]))).drop("words")


def _bands(shingles: Column) -> Column:
    """The smallest hash of the shingles under each of the bands' hash functions."""
    def smallest(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))

    return F.array(*[smallest(b) for b in range(BANDS)])


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """(id, license, notices, contained): the notices found per text and licence.

    ``contained`` is the largest share of a template's shingles found in one place, ``notices`` the
    number of places; templates of a licence that overlap in the text are one place. Whole texts are
    read; texts without a notice, or null, give no row, and rows that repeat an id are counted
    together. Templates need five words at least.
    """
    known = small_table(docs.sparkSession, [{"license": k, "notice": v} for k, vs in templates.items() for v in vs],
                        "license string, notice string")
    known = _with_shingles(known, "notice").select("license", F.col("shingles").alias("wanted"))
    # Some dozens of short texts; their shingles and lengths become constants of the scan.
    of_length = {}
    for r in known.collect():
        of_length.setdefault(len(r["wanted"]), set()).update(r["wanted"])

    def on(shingles: set[int]) -> Callable[[Column], Column]:
        """A test whether a shingle is one of these; long lists are looked up by hash."""
        return lambda s: s.isin(sorted(shingles))

    in_any = on(set().union(*of_length.values()))
    hits = F.filter(F.transform("shingles", lambda s, i: F.when(in_any(s), i)), lambda i: i.isNotNull())
    texts = (_with_shingles(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
             .select("id", "shingles", hits.alias("hits")))

    def starts(length: int) -> Column:
        """Starts of windows of a length, half a length apart, that hold a shingle of such a template."""
        step, in_own = max(1, length // 2), on(of_length[length])
        own = F.transform(F.filter("hits", lambda i: in_own(F.get("shingles", i))),
                          lambda i: F.floor(i / step).cast("int") * step)
        return F.transform(F.array_distinct(F.concat(own, F.transform(own, lambda i: F.greatest(i - step, F.lit(0))))),
                           lambda i: F.struct(i.alias("start"), F.lit(length).alias("length")))

    # Outer, as a plain explode would add a filter on its input, which moves below the words' column
    # and splits the text again for every shingle.
    windows = texts.select("id", "shingles", F.explode_outer(F.when(F.size("hits") > 0, F.concat(
        *[starts(n) for n in sorted(of_length)]))).alias("w")).where("w IS NOT NULL").select(
        "id", "w.*", F.slice("shingles", F.col("w.start") + 1, F.col("w.length")).alias("own"),
        F.greatest(F.col("w.start") - F.col("w.length"), F.lit(0)).alias("before"), "shingles").select(
        "id", "start", "length", "own", "before", F.slice("shingles", F.col("before") + 1, F.col("length") * 3).alias("around"))
    banded = windows.select("*", F.posexplode(_bands(F.col("own"))).alias("band", "value"))
    wanted = known.select("license", "wanted", F.posexplode(_bands(F.col("wanted"))).alias("band", "value"))
    # One row per template and band.
    found = banded.join(F.broadcast(wanted), ["band", "value"]).where(F.col("length") == F.size("wanted"))
    found = found.withColumn("both", F.array_intersect("wanted", "around"))
    share = F.size("both") / F.size(F.array_distinct("wanted"))
    # All windows on a notice place it alike: by the first of its shingles that the template has too.
    first = F.get("both", F.lit(0))
    begin = F.col("before") + F.array_position("around", first) - F.array_position("wanted", first)
    places = found.select("id", "license", share.alias("share"), F.struct(
        begin.alias("begin"), (begin + F.col("length") + SHINGLE - 1).alias("end")).alias("place")).where(
        F.col("share") >= CONTAINED)
    none = F.struct(F.lit(0).cast("bigint").alias("notices"), F.lit(-SHINGLE).cast("bigint").alias("end"))
    apart = F.aggregate(F.sort_array("places"), none, lambda seen, p: F.struct(
        (seen["notices"] + (p["begin"] >= seen["end"]).cast("bigint")).alias("notices"),
        F.greatest(seen["end"], p["end"]).alias("end")), lambda seen: seen["notices"])
    return places.groupBy("id", "license").agg(F.collect_set("place").alias("places"), F.max("share").alias("contained")).select(
        F.col("id").alias(id_col), "license", apart.alias("notices"), "contained")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return find_notices(read_table(spark, tables_dir, "documents"))
