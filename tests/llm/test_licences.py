"""Tests for licence detection. The notices quote public licence texts, with fictional copyright holders."""

from __future__ import annotations

from barlake.llm import queries
from barlake.llm.inputs import read_corpus_table
from barlake.llm.licences import scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    uses_python_workers,
    add_conflicting_columns,
)

BSD = """/* Copyright (c) 2020 Acme Works. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
 * {}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS". */"""
ENDORSEMENT = "3. Neither the name of Acme may be used to endorse or promote products derived from this software."
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""

CASES = [
    (BSD.format(ENDORSEMENT), ["BSD-3-Clause"], "permissive"),
    (BSD.format(""), ["BSD-2-Clause"], "permissive"),
    (
        BSD.format("3. Redistribution for money is forbidden."),
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (f"{MIT_PERMISSION} Hello there. {MIT_NOTICE}", ["MIT"], "permissive"),
    (f"{MIT_NOTICE} {MIT_PERMISSION}", [], "unrecognised"),
    (GPL, ["GPL-3.0-or-later"], "copyleft"),
    (
        "This work is licenced under the GNU General Public Licence, version 2.",
        ["GPL-2.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    (
        "Distributed under the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "Released under the MIT License\nLicensed under CC BY-NC-SA 4.0",
        ["MIT", "CC-BY-NC-SA-4.0"],
        "noncommercial",
    ),
    ("Released under the MIT License. " * 3, ["MIT"], "permissive"),
    ("This is not licensed under the MIT License.", [], "unrecognised"),
    ("Published under mitigating circumstances, and later reserved.", [], "none"),
    ("Copyright 2020 Acme Works.", [], "none"),
    (
        prose(0, 60_000) + "\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    *[(text, [], "none") for text in EDGE_CASE_TEXTS],
]


def test_classifies_licence_notices_and_edge_cases(spark):
    docs = documents(
        spark, [text for text, _, _ in CASES], ids=[None, *[1] * (len(CASES) - 1)]
    )
    scanned = scan_licences(add_conflicting_columns(docs))
    assert not uses_python_workers(scanned)
    actual = scanned.select("licences", "category", "found").collect()
    assert [tuple(row) for row in actual] == [
        (licences, category, "mine") for _, licences, category in CASES
    ]


def test_empty_input(spark):
    assert scan_licences(documents(spark, [])).collect() == []


def test_query_finds_exactly_the_documents_with_a_notice(spark, sample_dir):
    scanned = queries.licence_scan(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    rows = scanned.collect()
    assert any(row.licences for row in rows)
    assert all(
        (notice in row.text) == (spdx_id in row.licences)
        for row in rows
        for notice, spdx_id in notices.items()
    )
