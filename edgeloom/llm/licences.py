"""Licences named or quoted in texts, recognised by their sentences and the order of these.

A text is cut at sentence and line ends. Stretches between such cuts are normalised (lower case,
words only) and looked up among known licence sentences. The identifiers found, in order, are then
matched against rules: each rule is a sequence of identifiers that must follow one another, with
at most ``GAP`` other licence sentences between two of them. The longest rule wins where several
fit, so a full licence text isn't reported as its parts. Sentences between are matched on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP = 2


def _gnu_grants(family: str, terms: str) -> list[str]:
    """The grant in notices of the GNU licences, for programs and libraries."""
    return [f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {family} {terms}"
            for work in ("program", "library", "software")]


_OR_LATER = "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."

#: Known sentences of licences and notices, by identifier.
SENTENCES = {
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-title": ["The MIT License (MIT)", "MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-keep-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "as-is": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."],
    "apache-notice": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\");", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "apache-title": ["Apache License Version 2.0, January 2004"],
    "apache-limits": ["Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License v3.0."],
    "gpl-grant-3": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "gpl-grant-2": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "gpl-hope": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "mpl2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by-notice": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa-notice": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc-notice": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "lgpl21-grant": _gnu_grants("Lesser General Public License", _OR_LATER.format("2.1")),
    "lgpl21-notice": ["Licensed under the GNU Lesser General Public License v2.1.", "Licensed under the GNU Lesser General Public License, version 2.1.", "This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "lgpl3-grant": _gnu_grants("Lesser General Public License", _OR_LATER.format("3")),
    "lgpl3-notice": ["Licensed under the GNU Lesser General Public License v3.0.", "Licensed under the GNU Lesser General Public License, version 3.", "This work is licensed under the GNU Lesser General Public License, version 3."],
    "agpl3-grant": _gnu_grants("Affero General Public License", _OR_LATER.format("3")),
    "agpl3-notice": ["Licensed under the GNU Affero General Public License v3.0.", "Licensed under the GNU Affero General Public License, version 3.", "This work is licensed under the GNU Affero General Public License, version 3."],
    "gpl2-grant": [*_gnu_grants("General Public License", "version 2 as published by the Free Software Foundation."),
                   *_gnu_grants("General Public License", "as published by the Free Software Foundation; version 2 of the License.")],
    "gpl2-notice": ["Licensed under the GNU General Public License v2.0.", "Licensed under the GNU General Public License, version 2.", "This work is licensed under the GNU General Public License, version 2."],
    "isc-notice": ["ISC License", "Licensed under the ISC License.", "Released under the ISC License.", "This project is licensed under the ISC License."],
    "isc-grant": [f"Permission to use, copy, modify, {and_} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies." for and_ in ("and", "and/or")],
    "cc0-notice": ["CC0 1.0 Universal", "Licensed under CC0 1.0.", "This work is licensed under CC0 1.0 Universal.", "This work is dedicated to the public domain under CC0 1.0."],
    "cc0-waiver": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."],
    "unlicense-notice": ["The Unlicense", "Released under the Unlicense.", "Licensed under the Unlicense.", "This project is licensed under the Unlicense."],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
}

#: Licences (SPDX identifiers) with the sentence sequences that establish them.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-title", "mit-grant", "mit-keep-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-keep-notice"]), ("MIT", ["mit-title"]),
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-notice", "apache-limits"]), ("Apache-2.0", ["apache-title"]),
    ("GPL-3.0-only", ["gpl3-notice"]), ("GPL-3.0-or-later", ["gpl-grant-3"]), ("GPL-3.0-or-later", ["gpl-grant-3", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl-grant-2"]), ("GPL-2.0-or-later", ["gpl-grant-2", "gpl-hope"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("MPL-2.0", ["mpl2-notice"]), ("CC-BY-4.0", ["cc-by-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("LGPL-2.1-or-later", ["lgpl21-grant"]), ("LGPL-2.1-only", ["lgpl21-notice"]),
    ("LGPL-3.0-or-later", ["lgpl3-grant"]), ("LGPL-3.0-only", ["lgpl3-notice"]),
    ("AGPL-3.0-or-later", ["agpl3-grant"]), ("AGPL-3.0-only", ["agpl3-notice"]),
    ("GPL-2.0-only", ["gpl2-grant"]), ("GPL-2.0-only", ["gpl2-grant", "gpl-hope"]), ("GPL-2.0-only", ["gpl2-notice"]),
    ("ISC", ["isc-notice"]), ("ISC", ["isc-grant"]), ("ISC", ["isc-notice", "isc-grant"]),
    ("CC0-1.0", ["cc0-notice"]), ("CC0-1.0", ["cc0-waiver"]), ("CC0-1.0", ["cc0-notice", "cc0-waiver"]),
    ("Unlicense", ["unlicense-notice"]), ("Unlicense", ["unlicense-grant"]), ("Unlicense", ["unlicense-notice", "unlicense-grant"]),
]

_WORD = re.compile(r"[a-z0-9]+")
_CUT = re.compile(r"(?<=[.;:!?])\s+|\s*\n\s*")
#: Words of which every known sentence holds one; texts without them need no closer look.
HINT = r"(?i)licen[sc]e|permission|warrant|redistribut|copyright|public domain|cc0|cc by"


@cache
def _known() -> tuple[dict[tuple[str, ...], str], frozenset[str], int]:
    """Sentences by their words, the words they start with, and the words of the longest."""
    table = {tuple(_WORD.findall(s.lower())): name for name, texts in SENTENCES.items() for s in texts}
    return table, frozenset(words[0] for words in table), max(map(len, table))


def licence_sentences(text: str) -> list[tuple[str, int, int]]:
    """``(identifier, start, end)`` of the known sentences in a text, in order, longest first."""
    table, openers, longest = _known()
    cuts = [0, *(m.end() for m in _CUT.finditer(text)), len(text)]
    pieces = [(a, b, _WORD.findall(text[a:b].lower())) for a, b in zip(cuts, cuts[1:], strict=False)]
    pieces = [p for p in pieces if p[2]]
    found, i = [], 0
    while i < len(pieces):
        step = 1
        if pieces[i][2][0] in openers:
            words: list[str] = []
            for j in range(i, len(pieces)):
                words += pieces[j][2]
                if len(words) > longest:
                    break
                if name := table.get(tuple(words)):
                    best, step = (name, pieces[i][0], pieces[j][1]), j - i + 1
                    if found and found[-1][1] == best[1]:
                        found.pop()
                    found.append(best)
        i += step
    return found


def match_rules(names: list[str]) -> list[tuple[str, int, int]]:
    """``(licence, first, last)``: positions in ``names`` that each recognised rule spans.

    A rule uses up the sentences it matched. Those in its gaps can belong to other licences. It
    doesn't reach past another start of its own.
    """
    made, used = [], set()
    for i in range(len(names)):
        if i in used:
            continue
        best = None
        for licence, rule in RULES:
            places = [i] if names[i] == rule[0] else []
            for name in rule[1:] if places else []:
                at = places[-1]
                reach = range(at + 1, min(at + 2 + GAP, len(names)))
                found = next((x for x in reach if x not in used and names[x] in (name, rule[0])), None)
                if found is None or names[found] != name:
                    break
                places.append(found)
            if len(places) == len(rule) and (best is None or len(rule) > len(best[1])):
                best = (licence, places)
        if best:
            used.update(best[1])
            made.append((best[0], i, best[1][-1]))
    return made


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licence, start, end`` for every licence in every text; positions are characters.

    Null and empty texts hold none. Repeated rows give repeated results.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, licences, starts, ends = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                found = licence_sentences(text.as_py())
                for licence, first, last in match_rules([f[0] for f in found]):
                    at.append(row)
                    licences.append(licence)
                    starts.append(found[first][1])
                    ends.append(found[last][2])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(licences, pa.string()),
                 pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["doc_id", "licence", "start", "end"])

    return docs.select("doc_id", "text").where(F.col("text").rlike(HINT)).mapInArrow(
        scan, f"doc_id {id_type}, licence string, start bigint, end bigint")
