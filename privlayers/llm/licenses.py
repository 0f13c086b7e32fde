"""Licence scan: known licence sentences, in the order that a licence's rule asks for."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licences and licence notes. A sentence's number is its place here.
SENTENCES = (
    "Released under the MIT License.",
    "Licensed under the MIT License.",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Licensed under the Apache License, Version 2.0.",
    "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "you may not use this file except in compliance with the License.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "This work is licensed under the GNU General Public License, version 3.",
    "This program is free software:",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "Licensed under CC BY-NC 4.0.",
    "Licensed under CC BY 4.0.",
    "Licensed under CC BY-SA 4.0.",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
    "either version 2 of the License, or (at your option) any later version.",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
    "either version 2.1 of the License, or (at your option) any later version.",
    "This is free and unencumbered software released into the public domain.",
)
# Where texts are cut; a known sentence has such marks only at its end. An SPDX line stays whole.
SENTENCE_END = r"(?<!(?i:spdx-license-identifier))[.!?:;]+(?=\s|$)"

# Licence identifier and the sentences, by number, that name it when they follow in this order.
RULES = (
    ("MIT", (0,)),
    ("MIT", (1,)),
    ("MIT", (2, 3)),
    ("ISC", (4,)),
    ("Apache-2.0", (5,)),
    ("Apache-2.0", (6, 7)),
    ("BSD-3-Clause", (8, 9, 10, 11)),
    ("BSD-2-Clause", (8, 9, 10)),
    ("GPL-3.0", (12,)),
    ("GPL-3.0-or-later", (13, 14)),
    ("GPL-2.0-or-later", (13, 21, 22)),
    ("CC-BY-NC-4.0", (15,)),
    ("CC-BY-4.0", (16,)),
    ("CC-BY-SA-4.0", (17,)),
    ("CC-BY-4.0", (18,)),
    ("CC-BY-SA-4.0", (19,)),
    ("CC-BY-NC-4.0", (20,)),
    ("MPL-2.0", (23,)),
    ("AGPL-3.0-or-later", (24,)),
    ("LGPL-3.0-or-later", (25,)),
    ("LGPL-2.1-or-later", (26, 27)),
    ("Unlicense", (28,)),
)

# Short notes, such as "Distributed under the MIT License.": each opening with each name.
OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This project is licensed under",
    "This software is licensed under",
    "This work is licensed under",
    "This code is licensed under",
)
NAMES = {
    "the MIT License": "MIT",
    "the ISC License": "ISC",
    "the Apache License 2.0": "Apache-2.0",
    "the Apache License, Version 2.0": "Apache-2.0",
    "the Apache 2.0 License": "Apache-2.0",
    "the BSD 2-Clause License": "BSD-2-Clause",
    "the BSD 3-Clause License": "BSD-3-Clause",
    "the Mozilla Public License 2.0": "MPL-2.0",
    "the GNU General Public License v2.0": "GPL-2.0",
    "the GNU General Public License v3.0": "GPL-3.0",
    "the GNU Lesser General Public License v2.1": "LGPL-2.1",
    "the GNU Lesser General Public License v3.0": "LGPL-3.0",
    "the GNU Affero General Public License v3.0": "AGPL-3.0",
}
# What may follow in such a note.
POINTER = "see the LICENSE file for details"
# Identifiers that an SPDX line can name.
SPDX = (
    "MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "EPL-2.0", "BSL-1.0", "Zlib", "Unlicense",
    "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later",
    "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later",
    "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0",
)


def short_notes() -> dict[str, str]:
    """Sentences that name a licence by themselves, with the licence."""
    notes = {f"SPDX-License-Identifier: {name}": name for name in SPDX}
    for opening in OPENINGS:
        for name, license_id in NAMES.items():
            notes |= {f"{opening} {name}": license_id, f"{opening} {name} - {POINTER}": license_id}
    return notes


def _normal(sentence: str) -> str:
    """Lower-case ASCII letters and digits with one space between words."""
    return " ".join(re.findall("[a-z0-9]+", sentence.lower()))


def _telling_words(sentences: tuple[str, ...]) -> list[str]:
    """Few words such that every sentence has one of them."""
    left, chosen = [set(_normal(s).split()) for s in sentences], []
    while left:
        chosen.append(max(set().union(*left), key=lambda w: (len(w) > 5, sum(w in s for s in left), w)))
        left = [s for s in left if chosen[-1] not in s]
    return chosen


def _known(text: Column, breaks: str, numbers: dict[str, int]) -> Column:
    """Numbers of the known sentences in ``text``, in order, cut where ``breaks`` matches."""
    marked = F.regexp_replace(F.lower(text), breaks, "\u0001")
    plain = F.regexp_replace(marked, "[^a-z0-9\u0001]+", " ")
    found = F.filter(F.split(plain, " ?\u0001[ \u0001]*"), lambda s: F.trim(s).isin(*numbers))
    listed, values = F.array(*map(F.lit, numbers)), F.array(*map(F.lit, numbers.values()))
    return F.transform(found, lambda s: F.get(values, F.array_position(listed, F.trim(s)).cast("int") - 1))


def _licenses(ids: Column, rules: tuple[tuple[str, tuple[int, ...]], ...]) -> Column:
    """Licences whose rule's sentences follow each other in ``ids``. A rule that goes
    on from a shorter one takes its sentences first."""
    line = F.concat(F.lit(" "), F.array_join(F.transform(ids, lambda i: i.cast("string")), "  "), F.lit(" "))
    runs = [(name, " " + "  ".join(map(str, order)) + " ") for name, order in sorted(rules, key=lambda r: -len(r[1]))]
    found = []
    for name, run in runs:
        found.append(F.when(F.contains(line, F.lit(run)), F.lit(name)))
        if any(other in run for _, other in runs if other != run):
            line = F.replace(line, F.lit(run), F.lit(" / "))
    return F.array_compact(F.array(*found))


def license_findings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: tuple[str, ...] = SENTENCES,
    rules: tuple[tuple[str, tuple[int, ...]], ...] = RULES,
    notes: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per document and licence that its text states: the id, ``license``
    and ``sentence_ids``, the known sentences in it.

    Sentences are compared by their ASCII letters and digits in lower case, cut
    both at line ends (a note on its own line) and at sentence ends only (a licence
    wrapped over lines). A rule holds when its sentences follow in order with no
    other known sentence between. Sentences of ``notes`` (``short_notes()`` if not given) name
    their licence alone; all notes of a licence share one number, after those of ``sentences``. An old SPDX
    identifier that ends in a plus sign is read without it. Null and empty texts give no rows; rows that
    repeat an id give rows of their own. Other columns of ``docs`` are ignored.
    Known sentences that texts would be cut inside are refused.
    """
    uncut = [s for s in sentences if re.search(SENTENCE_END + r"\s*\S", s)]
    if uncut:
        raise ValueError(f"these would never match, list their parts instead: {uncut}")
    notes = short_notes() if notes is None else notes
    named = {name: len(sentences) + i for i, name in enumerate(dict.fromkeys(notes.values()))}
    numbers = {_normal(s): named[name] for s, name in notes.items()} | {_normal(s): i for i, s in enumerate(sentences)}
    rules = (*rules, *((name, (i,)) for name, i in named.items()))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # A plain search for telling words spares most texts the patterns.
    telling = [F.contains(F.lower("text"), F.lit(w)) for w in _telling_words((*sentences, *notes))]
    texts = texts.where(reduce(or_, telling)).select(
        "id", _known(F.col("text"), rf"{SENTENCE_END}|\n", numbers).alias("a"), _known(F.col("text"), SENTENCE_END, numbers).alias("b")
    ).where("size(a) > 0 or size(b) > 0")
    found = F.array_union(_licenses(F.col("a"), rules), _licenses(F.col("b"), rules))
    known = F.when(F.size("a") >= F.size("b"), F.col("a")).otherwise(F.col("b"))
    return texts.select(F.col("id").alias(id_col), F.explode(found).alias("license"), known.alias("sentence_ids"))
