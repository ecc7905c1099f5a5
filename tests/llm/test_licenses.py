"""Test license detection on public license texts. Copyright holders and years are fictitious."""

import pytest

from tamiz.llm.license_rules import LicenseRule
from tamiz.llm.licenses import scan_licenses
from tests.compare import records
from tests.llm.corpus import make_document, make_df, edge_case_documents, make_text

MIT = """Copyright (c) 2020 Example Author
All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""
BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the copyright holder nor the names of its contributors may
 *    be used to endorse or promote products derived from this software.
"""
EXTRA_CLAUSE = " * 3. Redistribution on Sundays is not permitted.\n"
DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES.'
LGPL = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""
MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("Licensed under the Apache Licence, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("Available under CC BY 4.0", ["CC-BY-4.0"], "permissive"),
    ("All rights reserved.", ["LicenseRef-all-rights-reserved"], "proprietary"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"], "copyleft"),
    (
        "Released under GPLv2. Parts are available under MIT.",
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    ("This is not released under the MIT License.", [], "unknown"),
    ("We compared the MIT License with others.", [], "unknown"),
    ("A simple example about nothing.", [], "none"),
    (MIT, ["MIT"], "permissive"),
    (LGPL, ["LGPL-2.1-or-later"], "copyleft"),
    (MPL, ["MPL-2.0"], "copyleft"),
    (
        BSD_GRANT + SOURCE_CLAUSE + BINARY_CLAUSE + DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + SOURCE_CLAUSE + BINARY_CLAUSE + ENDORSEMENT_CLAUSE + DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BINARY_CLAUSE + SOURCE_CLAUSE + DISCLAIMER,
        ["LicenseRef-altered"],
        "unknown",
    ),
    (
        BSD_GRANT + SOURCE_CLAUSE + BINARY_CLAUSE + EXTRA_CLAUSE + DISCLAIMER,
        ["LicenseRef-altered"],
        "unknown",
    ),
    (
        f"{make_text('long', 40_000)}\nReleased under the MIT License.\n" * 2,
        ["MIT"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    texts = [
        f"{make_text(n, 9)}\n{text}\n{make_text(-n, 9)}."
        for n, (text, *_) in enumerate(CASES)
    ]
    rows = records(
        scan_licenses(
            make_df(spark, (make_document(*pair) for pair in enumerate(texts)))
        )
    )
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_license_from_text(scanned, number):
    assert (scanned[number]["licenses"], scanned[number]["license_terms"]) == CASES[
        number
    ][1:]


def test_sentences_are_listed_in_text_order(scanned):
    expected = ["copyright", "reserved", "mit-grant", "mit-notice", "mit-warranty"]
    assert (
        scanned[CASES.index((MIT, ["MIT"], "permissive"))]["license_sentences"]
        == expected
    )


def test_applies_custom_rules(spark):
    sentences = {"staff": "for staff only", "secret": "keep it secret"}
    rules = [LicenseRule("Internal", "proprietary", "staff secret")]
    df = make_df(spark, [make_document(1, "For staff only! Hello. Keep it secret.")])
    assert scan_licenses(df, sentences, rules, "staff|secret").first().licenses == [
        "Internal"
    ]


def test_handles_edge_case_documents(spark):
    df = make_df(spark, edge_case_documents()).withColumnRenamed("line", "licenses")
    rows = records(scan_licenses(df))
    actual = [(row["licenses"], row["license_terms"], row["row"]) for row in rows]
    assert actual == [([], "none", "mine")] * len(edge_case_documents())
