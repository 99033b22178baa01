"""Recognise licences in documents from known sentences and ordered rules.

A text is normalised to lower-case words. Each known licence sentence in it is
replaced by its identifier, which leaves the document's sequence of
identifiers. A rule names a licence by the identifiers that must
follow one another, so a full licence text, its standard notice and a one-line
grant are each recognised, and a longer rule outranks the shorter ones inside it.

Everything is built-in string and array functions on one row at a time;
nothing is shuffled.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import read_table

# Sentences of licence texts and notices. "..." stands for up to twelve words.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of ... nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "gpl-free": "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version",
    "gpl-hope": "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl-free": "free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version",
    "agpl-free": "free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version",
    "gpl-2-or-later": "2 of the License, or (at your option) any later version.",
    "lgpl-2.1-or-later": "2.1 of the License, or (at your option) any later version.",
    "gpl-3-or-later": "3 of the License, or (at your option) any later version.",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

# Names by which one-line grants ("Released under the MIT License") refer to
# a licence. A grant of such a name is a sentence of its own.
NAMES = {
    "MIT": ("MIT License", "MIT Licence", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD license", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD license", "BSD-3-Clause"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3", "GPL-3.0"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0", "CC0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4.0 International", "CC BY 4.0"),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License", "Creative Commons Attribution-ShareAlike 4.0 International", "CC BY-SA 4.0"),
    "CC-BY-SA-3.0": ("Creative Commons Attribution-ShareAlike 3.0 Unported License", "Creative Commons Attribution-ShareAlike 3.0 Unported", "CC BY-SA 3.0"),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial 4.0 International", "CC BY-NC 4.0"),
    "CC-BY-NC-SA-4.0": ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International", "CC BY-NC-SA 4.0"),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International License", "Creative Commons Attribution-NoDerivatives 4.0 International", "CC BY-ND 4.0"),
}

# Rule name, licence, and the sentences that must follow one another.
RULES = (
    ("mit-text", "MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("mit-part", "MIT", ("mit-grant",)),
    ("isc-text", "ISC", ("isc-grant", "isc-warranty")),
    ("bsd-3-text", "BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("bsd-2-text", "BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("apache-full-notice", "Apache-2.0", ("apache-notice", "apache-copy", "apache-as-is")),
    ("apache-notice", "Apache-2.0", ("apache-notice",)),
    ("gpl-2-notice", "GPL-2.0-or-later", ("gpl-free", "gpl-2-or-later", "gpl-hope")),
    ("gpl-3-notice", "GPL-3.0-or-later", ("gpl-free", "gpl-3-or-later", "gpl-hope")),
    ("lgpl-2.1-notice", "LGPL-2.1-or-later", ("lgpl-free", "lgpl-2.1-or-later", "gpl-hope")),
    ("lgpl-3-notice", "LGPL-3.0-or-later", ("lgpl-free", "gpl-3-or-later", "gpl-hope")),
    ("agpl-3-notice", "AGPL-3.0-or-later", ("agpl-free", "gpl-3-or-later", "gpl-hope")),
    ("mpl-notice", "MPL-2.0", ("mpl-notice",)),
    ("cc0-waiver", "CC0-1.0", ("cc0-waiver",)),
    ("unlicense", "Unlicense", ("unlicense",)),
    *((f"grant-{name}", name, (f"grant-{name}",)) for name in NAMES),
)

GRANT = (
    r"(?:(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the |an? )?(?:terms of (?:the |an? )?)?"
    r"|marked (?:with )?|spdx license identifier )"
)
# "An MIT-style licence" isn't the MIT licence.
ONLY_ALIKE = "(?! (?:style|like|compatible) )"
# Every sentence above holds one of these, so texts without them are passed over.
ANCHORS = ("licen", "copyright", "permission", "redistribut", "warrant", "public domain", "under", "marked")
MARK = "§"


def _normal(sentence: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def sentence_patterns() -> dict[str, str]:
    """For each sentence identifier, the pattern of its normalised words."""
    gap = r" (?:[^ ]+ ){1,12}?"
    long = {k: gap.join(map(_normal, s.split("..."))) for k, s in SENTENCES.items()}
    grants = {f"grant-{k}": GRANT + "(?:" + "|".join(map(_normal, names)) + ")" + ONLY_ALIKE for k, names in NAMES.items()}
    return long | grants


def _identifiers(text: Column) -> Column:
    """The known sentences of a text in order, as `` id id ``. Longer names
    are tried first, so "CC BY-NC-SA" isn't taken for "CC BY-NC"."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    patterns = sorted(sentence_patterns().items(), key=lambda x: -len(x[1]))
    marked = reduce(lambda t, x: F.regexp_replace(t, f" {x[1]}(?= )", f" {MARK}{x[0]}"), patterns, words)
    return F.array_join(F.regexp_extract_all(marked, F.lit(f"{MARK}([a-zA-Z0-9.-]+)"), F.lit(1)), "  ")


def licences(docs: DataFrame) -> DataFrame:
    """One row for each licence rule that a document meets: doc_id, licence,
    rule, sentences (how many the rule has) and times.

    A rule whose sentences are part of a longer match counts only for its
    other occurrences. Documents without a known sentence, null and empty
    texts included, give no row. Repeated documents give repeated rows.
    """
    lower = F.lower("text")
    may_match = reduce(Column.__or__, (lower.contains(a) for a in ANCHORS))
    found = docs.select("doc_id", "text").filter(may_match).select("doc_id", F.concat(F.lit(" "), _identifiers(F.col("text")), F.lit(" ")).alias("ids"))
    left = found.filter("ids != '  '")
    for k, (_, _, sentences) in enumerate(sorted(RULES, key=lambda r: -len(r[2]))):
        sequence = " " + "  ".join(sentences) + " "
        without = F.replace("ids", F.lit(sequence), F.lit(""))
        left = left.withColumn(f"n{k}", ((F.length("ids") - F.length(without)) / len(sequence)).cast("int")).withColumn("ids", without)
    met = F.array(*[
        F.struct(F.lit(licence).alias("licence"), F.lit(rule).alias("rule"), F.lit(len(sentences)).alias("sentences"), F.col(f"n{k}").alias("times"))
        for k, (rule, licence, sentences) in enumerate(sorted(RULES, key=lambda r: -len(r[2])))
    ])
    return left.select("doc_id", F.inline(F.filter(met, lambda m: m["times"] > 0)))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence named or quoted in the documents."""
    return licences(read_table(spark, folder, "documents"))
