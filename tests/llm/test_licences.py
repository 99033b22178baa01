"""Licence recognition on full texts, notices, one-line grants and near misses."""

from __future__ import annotations

import re

import pytest

from postlens.llm import licences as lic

S = lic.SENTENCES
MIT = "\n\n".join([S["mit-grant"].replace(" to ", "\nto "), S["mit-notice"], S["mit-warranty"]])
BSD = " * ".join([S["bsd-grant"], S["bsd-source"], S["bsd-binary"]])

# Texts made up for these tests around the licence sentences.
CASES = [
    ("Some words.\nReleased under the MIT License.\nMore.", {("MIT", 1, 1)}),
    ("This work is licensed under the GNU General Public License, version 3.", {("GPL-3.0", 1, 1)}),
    ("Licensed under CC BY-NC-SA 4.0. licensed under CC BY-NC 4.0! Licensed under CC BY-NC 4.0", {("CC-BY-NC-SA-4.0", 1, 1), ("CC-BY-NC-4.0", 1, 2)}),
    ("// SPDX-License-Identifier: Apache-2.0\nint x;", {("Apache-2.0", 1, 1)}),
    ("Copyright (c) A. Person\n" + MIT, {("MIT", 3, 1)}),
    (MIT + " and again " + MIT, {("MIT", 3, 2)}),
    (BSD, {("BSD-2-Clause", 3, 1)}),
    (BSD + S["bsd-names"].replace("...", "the Example Company"), {("BSD-3-Clause", 4, 1)}),
    (S["gpl-free"] + " " + S["gpl-3-or-later"] + "\n\n" + S["gpl-hope"], {("GPL-3.0-or-later", 3, 1)}),
    (S["mit-notice"] + S["mit-warranty"], set()),
    ("A story, marked with CC0 1.0 Universal.", {("CC0-1.0", 1, 1)}),
    ("Tales by A. Person is licensed under Creative Commons Attribution 4.0 International", {("CC-BY-4.0", 1, 1)}),
    ("Released under an MIT-style license.", set()),
    ("Licensed under the MITRE terms, with permission.", set()),
    (None, set()),
    ("", set()),
    ("x " * 100_000 + "Released under the MIT License", {("MIT", 1, 1)}),
]


GNU = "{0} is free software{1} you can redistribute it and/or modify\nit under the terms of the GNU {2}General Public License as published by\nthe Free Software Foundation{3} either version {4} of the License, or\n(at your option) any later version.\n\n{0} is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\nGNU {2}General Public License for more details."
CC = "This work is licensed under a Creative Commons Attribution{} License."

# The standard notice of each licence that grants can name.
NOTICES = {
    "MIT": MIT,
    "ISC": S["isc-grant"] + "\n\n" + S["isc-warranty"],
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + " * " + S["bsd-names"].replace("...", "the copyright holder"),
    "Apache-2.0": "\n".join(S[k] for k in ("apache-notice", "apache-copy", "apache-as-is")),
    "GPL-2.0": GNU.format("This program", ";", "", ";", "2"),
    "GPL-3.0": GNU.format("This program", ":", "", ",", "3"),
    "LGPL-2.1": GNU.format("This library", ";", "Lesser ", ";", "2.1"),
    "LGPL-3.0": GNU.format("This program", ":", "Lesser ", ",", "3"),
    "AGPL-3.0": GNU.format("This program", ":", "Affero ", ",", "3"),
    "MPL-2.0": S["mpl-notice"] + " If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "CC0-1.0": "To the extent possible under law, A. Person has waived all copyright and related or neighboring rights to This Work.",
    "CC-BY-4.0": CC.format(" 4.0 International"),
    "CC-BY-SA-4.0": CC.format("-ShareAlike 4.0 International"),
    "CC-BY-SA-3.0": CC.format("-ShareAlike 3.0 Unported"),
    "CC-BY-NC-4.0": CC.format("-NonCommercial 4.0 International"),
    "CC-BY-NC-SA-4.0": CC.format("-NonCommercial-ShareAlike 4.0 International"),
    "CC-BY-ND-4.0": CC.format("-NoDerivatives 4.0 International"),
}


def test_standard_notice_of_every_licence(spark):
    assert set(NOTICES) == set(lic.NAMES)
    rows = lic.licences(spark.createDataFrame(list(NOTICES.items()), "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.times) for r in rows) == sorted((k, k + "-or-later" * ("GPL" in k), 1) for k in NOTICES)


def test_cases(spark):
    docs = spark.createDataFrame([(i, t, "a", 3) for i, (t, _) in enumerate(CASES)], "doc_id long, text string, ids string, n0 int")
    rows = lic.licences(docs).collect()
    for i, (_, expected) in enumerate(CASES):
        assert {(r.licence, r.sentences, r.times) for r in rows if r.doc_id == i} == expected, i
    assert lic.licences(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", sorted(lic.SENTENCES))
def test_every_sentence_would_be_looked_at(name):
    whole = [s for _, _, s in lic.RULES if name in s]
    assert whole and all(any(a in " ".join(S[k] for k in rule).lower() for a in lic.ANCHORS) for rule in whole)


def test_tables_against_line_search(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    grants = {"MIT": "Released under the MIT License", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0", "Apache-2.0": "Licensed under the Apache License, Version 2.0", "GPL-3.0": "licensed under the GNU General Public License, version 3"}
    expected = {
        (r.doc_id, name, len(re.findall(re.escape(line), r.text or "")))
        for r in spark.read.parquet(f"{folder}/documents.parquet").collect() for name, line in grants.items() if line in (r.text or "")
    }
    assert expected and {(r.doc_id, r.licence, r.times) for r in lic.document_licences(spark, folder).collect()} == expected
