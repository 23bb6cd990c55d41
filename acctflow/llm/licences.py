"""Licence scan: canonical digests of whole texts, joined to the digests of known licence texts.

Case, punctuation, white space, copyright lines and equivalent spellings don't change what a
licence says, so they are normalised away on both sides. What is compared is always an entire
text: the document as a whole, and each of its lines and paragraphs for the notices that files
carry at their head or foot. The full texts known are the files in ``licence_texts``.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licence identifiers and the notices by which texts are commonly placed under them.
KNOWN_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    # Paragraphs of standard headers, and those of full texts that no other licence has.
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    *((f"{name}-{version}", f"This {what} is free software{sign} you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation; either version {number} of the License, or (at your option) any later version.")
      for name, kind, version, number in (("GPL", "", "2.0", "2"), ("GPL", "", "3.0", "3"), ("LGPL", "Lesser ", "2.1", "2.1"), ("LGPL", "Lesser ", "3.0", "3"))
      for what, sign in (("program", ":"), ("library", ";"), ("file", ":"))),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://www.mozilla.org/MPL/2.0/."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    *(("BSD-3-Clause", f"{number}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.") for number in ("", "3. ")),
]

#: Headings that short licence texts often come under.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License"],
}

#: Spellings that licence texts use for one another, in normalised form.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "version": "v",
    "copyright holder": "copyright owner",
    "favour": "favor",
    "merchantibility": "merchantability",
    "whilst": "while",
    "http": "https",
}

_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:(?i:copyright)\b[^\n]*(?:\d{4}|\([cC]\)|©)|©|\([cC]\)\s*\d{4})[^\n]*$"

_BLANK_LINES = r"\n(?:[^\p{L}\p{N}\n]*\n)+"


def canonical(text: Column) -> Column:
    """Words in lower case with single spaces, without copyright lines, in one spelling."""
    out = F.regexp_replace(text, _COPYRIGHT_LINE, " ")
    out = F.trim(F.regexp_replace(F.lower(out), r"[^\p{L}\p{N}]+", " "))
    return out


def one_spelling(words: Column) -> Column:
    out = F.concat(F.lit(" "), words, F.lit(" "))
    for other, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(out)


def _digest(text: Column) -> Column:
    return F.sha2(one_spelling(canonical(text)).cast("binary"), 256)


def full_texts() -> list[tuple[str, str]]:
    """Full licence texts in the forms in which they are passed on.

    Short ones come with or without a heading, "All rights reserved." and numbers before their
    conditions; long ones with or without the instructions after their terms.
    """
    out = []
    for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        if file.stem in TITLES:
            bodies = {text, re.sub(r"(?m)^\d\. ", "", text)}
            out += [(file.stem, f"{title}\n{rights}\n{body}") for title in ["", *TITLES[file.stem]] for rights in ("", "All rights reserved.") for body in bodies]
        else:
            terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
            # Copies name an owner where the text has a placeholder; such a line doesn't count in them.
            out += [(file.stem, form) for form in {text, terms, terms + end, text.replace("Copyright [yyyy] [name of copyright owner]", "")}]
    return out


def known_notices(spark: SparkSession) -> DataFrame:
    """``licence, text`` of all known notices and full licence texts."""
    return spark.createDataFrame(KNOWN_NOTICES + full_texts(), "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, licences`` (sorted), ``whole_text`` and ``n_notices`` for every row of docs.

    known has ``licence`` and ``text``: notices, or full licence texts. ``whole_text`` tells whether
    a document is nothing but a known licence text, ``n_notices`` how many of its lines and paragraphs
    are known notices. Paragraphs end at lines without a letter or digit, such as bare comment signs. Null and empty texts, and known texts without a word, match nothing. Repeated rows each
    get a row. Works with any number of known texts: both sides are joined by digest.
    """
    digests = known.where(F.length(canonical(F.col("text"))) > 0).select(_digest(F.col("text")).alias("digest"), "licence")
    digests = digests.where("licence is not null").groupBy("digest").agg(F.min("licence").alias("licence"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.coalesce("text", F.lit("")).alias("text"))
    lines = F.split("text", "\n", -1)
    paragraphs = F.split("text", _BLANK_LINES, -1)
    longer = F.when(F.size(paragraphs) > 1, F.filter(paragraphs, lambda p: p.contains("\n"))).otherwise(F.array().cast("array<string>"))
    parts = F.when(F.size(lines) > 1, F.concat(F.array("text"), lines, longer)).otherwise(F.array("text"))
    units = rows.select("doc_id", "mark", F.posexplode(parts).alias("at", "unit")).select("doc_id", "mark", "at", _digest(F.col("unit")).alias("digest"))
    found = (
        units.join(digests, "digest")
        .groupBy("doc_id", "mark")
        .agg(
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.max(F.col("at") == 0).alias("whole_text"),
            F.countDistinct(F.when(F.col("at") > 0, F.col("at"))).alias("n_notices"),
        )
    )
    ids = rows.select(F.col("doc_id").alias("id"), F.col("mark").alias("own"))
    same = F.equal_null("id", "doc_id") & (F.col("own") == F.col("mark"))
    return ids.join(found, same, "left").select(
        F.col("id").alias("doc_id"),
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"),
        F.coalesce("n_notices", F.lit(0)).cast("long").alias("n_notices"),
    )
