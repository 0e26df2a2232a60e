"""Licence notices against a plain search of every position."""

import os
import re

from subsight.llm.license_scan import TEMPLATES, find_notices


def _plain(text):
    words = re.findall("[a-z]+", (text or "").lower())
    have = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    found = set()
    for name, notice in ((name, notice) for name, notices in TEMPLATES.items() for notice in notices):
        parts = re.findall("[a-z]+", notice.lower())
        wanted = {tuple(parts[i:i + 5]) for i in range(len(parts) - 4)}
        if any(len(wanted & set(have[i:i + len(wanted)])) >= 0.8 * len(wanted) for i in range(len(have))):
            found.add(name)
    return found


def test_matches_plain_search(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    want = {(r.doc_id, name) for r in docs.collect() for name in _plain(r.text)}
    assert len(want) > 10 and {(r.doc_id, r.license) for r in find_notices(docs).collect()} == want


def test_odd_texts(spark):
    mit, gpl = TEMPLATES["MIT"][0], TEMPLATES["GPL"][0]
    rows = [(1, None), (2, ""), (3, "word " * 50_000 + mit.upper()), (4, f"{mit}. x {mit}"), (5, "under the MIT License"),
            (6, gpl.replace("3", "2") + " or later"), (7, gpl.replace("GNU", "NEW")), (4, mit), (None, mit)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS license")
    got = {(r.doc_id, r.license) for r in find_notices(df).collect()}
    assert got == {(3, "MIT"), (4, "MIT"), (6, "GPL"), (None, "MIT")}
    assert find_notices(df.limit(0)).count() == 0


# How licences are written in files and on pages, as (licence, text).
IN_USE = [
    ("MIT", """MIT License

Copyright (c) 2019 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""),
    ("MIT", "This project is licensed under the MIT License - see the LICENSE.md file for details"),
    ("BSD", """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer."""),
    ("GPL", """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""),
    ("LGPL", """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""),
    ("AGPL", """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License."""),
    ("Apache-2.0", """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License."""),
    ("MPL-2.0", """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""),
    ("ISC", """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
    ("CC-BY", "Except where noted, content on this site is licensed under a Creative Commons Attribution 4.0 International license."),
    ("CC-BY-SA", "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply."),
    (None, "Permission was granted to the museum to keep copies of the letters, free of charge."),
]


def test_licences_as_written_in_files(spark):
    df = spark.createDataFrame([(i, "word " * (7 * i) + text) for i, (_, text) in enumerate(IN_USE)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.notices) for r in find_notices(df).collect())
    assert got == [(i, name, 1) for i, (name, _) in enumerate(IN_USE) if name]


def test_each_template_names_one_licence(spark):
    rows = [(i, name, notice) for i, (name, notice) in enumerate((k, v) for k, vs in TEMPLATES.items() for v in vs)]
    df = spark.createDataFrame([(i, f"{text}. Some other words follow here. {text}") for i, _, text in rows], "doc_id long, text string")
    assert sorted((r.doc_id, r.license, r.notices) for r in find_notices(df).collect()) == [(i, name, 2) for i, name, _ in rows]
