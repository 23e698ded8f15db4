from __future__ import annotations

import pytest

from tablescribe.llm.licenses import scan_licenses
from tests.llm.corpus import documents, generate_text
from tests.support import get_physical_plan, collect_sorted_rows, table

# The copyright holders in these notices are fictional.
BSD_START = """/* Copyright (c) 2019 Example Guild. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_THIRD_CLAUSE = """ * 3. Neither the name of the guild nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
BSD_END = ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED. */'
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files, to deal in it, subject to the following conditions:

# The above copyright notice and this permission notice shall be included in all copies."""
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
any later version."""

CASES = {
    "Released under the MIT License.": ("MIT", "permissive"),
    "menu | home |\nLicensed under the Apache License, Version 2.0.": (
        "Apache-2.0",
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0-only",
        "copyleft",
    ),
    "Distributed under the GNU Lesser General Public Licence v2.1+": (
        "LGPL-2.1-or-later",
        "weak_copyleft",
    ),
    "Licensed under the GPL.": ("LicenseRef-GPL", "copyleft"),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 Unported License": (
        "CC-BY-SA-3.0",
        "copyleft",
    ),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR AGPL-3.0-or-later": (
        "AGPL-3.0-or-later",
        "copyleft",
    ),
    "All rights reserved.": ("LicenseRef-All-Rights-Reserved", "proprietary"),
    BSD_START + BSD_THIRD_CLAUSE + BSD_END: ("BSD-3-Clause", "permissive"),
    BSD_START + BSD_END: ("BSD-2-Clause", "permissive"),
    BSD_THIRD_CLAUSE + BSD_END: ("NOASSERTION", "unknown"),
    MIT: ("MIT", "permissive"),
    GPL: ("GPL-2.0-or-later", "copyleft"),
    "This is not licensed under the MIT License.": ("NOASSERTION", "unknown"),
    "Licensed under the Goblin Market License.": ("NOASSERTION", "unknown"),
    "Sie kam mit der Apache 2 und einer Distribution.": ("NONE", "none"),
    "": ("NONE", "none"),
    None: ("NONE", "none"),
    generate_text(1, 100_000)
    + " " * 100_000
    + "Released under the ISC license.": ("ISC", "permissive"),
    "Licensed under the ISC license. Licensed under the MIT license. "
    * 200: ("ISC", "permissive"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {row.text: row for row in scan_licenses(documents(spark, CASES)).collect()}


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_selects_most_restrictive_license(scanned, text):
    assert (scanned[text].license, scanned[text].license_family) == CASES[text]


def test_lists_sentences_and_licenses_in_document_order(scanned):
    bsd_2_clause = scanned[BSD_START + BSD_END]
    assert (
        bsd_2_clause.license_sentences
        == "Copyright AllRightsReserved BsdPreamble BsdSource BsdBinary AsIs".split()
    )
    assert bsd_2_clause.licenses == ["BSD-2-Clause"]
    assert scanned[list(CASES)[-1]].licenses == ["ISC", "MIT"]


def test_handles_edge_cases_without_python_udfs_or_shuffle(spark):
    docs = table(
        spark,
        "doc_id bigint, text string, license int",
        [(None, "License: MIT", 1)] * 2,
    )
    assert (
        collect_sorted_rows(scan_licenses(docs), "doc_id", "license")
        == [(None, "MIT")] * 2
    )
    assert scan_licenses(docs.limit(0)).isEmpty()
    assert not any(
        node in get_physical_plan(scan_licenses(docs))
        for node in ("Python", "Exchange")
    )
