"""Licence notices in documents, by the Dice coefficient over word bigrams.

Texts and templates are lower-cased (A-Z) and reduced to words of letters and
digits. A notice is a stretch of words as long as its template. A template is
tried only where the document has enough of its bigrams for the wanted
coefficient, which rules out nearly all pairs. A version that a template states
must be the one that the notice states, as one number hardly changes the coefficient.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscreen.llm.words import BASE, PUNCTUATION, distinct, mix, word_hashes

BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met:"
)
BSD_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, '
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO "
    "EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
    "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
    "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE."
)
MIT_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
    "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
    "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
    "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)


def _gnu(name: str, version: str, dated: str) -> tuple[str, ...]:
    """The notices of a GNU licence, and the title with which its full text begins."""
    terms = "is free software: you can redistribute it and/or modify it under the terms of the GNU"
    return (
        f"This work is licensed under the GNU {name}, version {version}.",
        f"Licensed under the GNU {name} v{version}.",
        *(f"This {kind} {terms} {name} as published by the Free Software Foundation, either version {version} of the License, or (at your "
          "option) any later version." for kind in ("program", "library")),
        *(f"This {kind} {terms} {name} version {version} as published by the Free Software Foundation." for kind in ("program", "library")),
        f"GNU {name} Version {version}, {dated} Free Software Foundation, Inc.",
        f"GNU {name} Version {version}, {dated.partition(' Copyright')[0]}",
    )


def _eclipse(version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the Eclipse Public License, version {version}.",
        f"Eclipse Public License - v {version}",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        f"v{version} which accompanies this distribution, and is available at",
    )


def _free_documentation(version: str, dated: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU Free Documentation License, version {version}.",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, "
        f"Version {version} or any later version published by the Free Software Foundation",
        f"GNU Free Documentation License Version {version}, {dated}",
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    found = {}
    for version, region in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        changes = "NoDerivatives" if version == "4.0" else "NoDerivs"
        for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", f"Attribution-{changes}"),
                            ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                            ("BY-NC-ND", f"Attribution-NonCommercial-{changes}")):
            found[f"CC-{short}-{version}"] = (
                f"Licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {name} {version} {region} License.",
                f"Creative Commons {name} {version} {region} License",
                f"Available under the Creative Commons {name} License {version}",
            )
    return found


#: Usual notices by SPDX identifier; more than one text may stand for a licence.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software.",
        MIT_WARRANTY,
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
    ),
    "GPL-1.0": _gnu("General Public License", "1", "February 1989 Copyright (C) 1989"),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007 Copyright (C) 2007"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991 Copyright (C) 1991"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007 Copyright (C) 2007"),
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007 Copyright (C) 2007"),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, "
        "contributes to the creation of, or owns Covered Software.",
    ),
    "MPL-1.1": (
        "Licensed under the Mozilla Public License, version 1.1.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except "
        "in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    "MPL-1.0": ("Licensed under the Mozilla Public License, version 1.0.",),
    "EPL-1.0": _eclipse("1.0"),
    "EPL-2.0": _eclipse("2.0"),
    "GFDL-1.2": _free_documentation("1.2", "November 2002"),
    "GFDL-1.3": _free_documentation("1.3", "3 November 2008"),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Boost Software License - Version 1.0 - August 17th, 2003",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
        "compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    **_creative_commons(),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.", f"{BSD_START} {BSD_CLAUSES}", f"{BSD_START} {BSD_CLAUSES} {BSD_WARRANTY}",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.", f"{BSD_START} {BSD_CLAUSES} {BSD_NAMES}",
        f"{BSD_START} {BSD_CLAUSES} {BSD_NAMES} {BSD_WARRANTY}",
    ),
    "BSD-2-Clause OR BSD-3-Clause": (BSD_START,),  # where the clauses are cut off
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        ISC_WARRANTY,
    ),
}

for _id in [*TEMPLATES]:
    if " " not in _id:
        ends = ("", "-only", "-or-later") if "GPL" in _id or "GFDL" in _id else ("",)
        TEMPLATES[_id] += tuple(f"SPDX-License-Identifier: {_id}{end}" for end in ends)
# GNU licences that are named without a version.
for _id, _name in (("GPL", "General Public License"), ("LGPL", "Lesser General Public License"), ("AGPL", "Affero General Public License")):
    TEMPLATES[_id] = (f"Licensed under the GNU {_name}.",)

#: A number after "version", "v", "licence" or a hyphen, or any number with a point.
VERSION = re.compile(r"(?:\bversion|\bv\.?|\blicen[cs]e|-)[\s,:(]*(\d+(?:\.\d+)*)|\b(\d+\.\d+)\b", re.IGNORECASE)


def stated_version(text: str) -> str | None:
    """The first version in a text, without a final ``.0``; null if there is none."""
    found = VERSION.search(text)
    return (found[1] or found[2]).removesuffix(".0") if found else None


def _bigrams(text: str | None) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Hashes of the word bigrams, the byte at which each word begins, and the bytes."""
    raw = (text or "").encode("utf-8", "replace")
    words, starts = word_hashes(raw, PUNCTUATION)
    return mix(words[:-1] * np.uint64(BASE) + words[1:]), starts, raw


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``of``."""
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values


class Matcher:
    """Finds the notices of a set of templates in one text at a time."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], least: float):
        self.least = least
        self.templates = []
        for name, texts in templates.items():
            for text in texts:
                pairs = _bigrams(text)[0]
                self.templates.append((name, distinct(pairs), len(pairs), stated_version(text)))
        self.known = distinct(np.concatenate([pairs for _, pairs, _, _ in self.templates]))
        self.holds = np.stack([_member(self.known, pairs) for _, pairs, _, _ in self.templates], axis=1)

    def _dice(self, stretch: np.ndarray, pairs: np.ndarray) -> float:
        stretch = distinct(stretch)
        return 2 * int(np.count_nonzero(_member(stretch, pairs))) / (len(stretch) + len(pairs))

    @staticmethod
    def _version(raw: bytes, starts: np.ndarray, first: int, size: int) -> str | None:
        """The version that a stretch of ``size`` bigrams states, or else the three words after it."""
        after = first + size + 4
        return stated_version(raw[starts[first]:starts[after] if after < len(starts) else len(raw)].decode("utf-8", "replace"))

    def find(self, text: str | None) -> list[dict]:
        """Notices in text order. Where several fit the same words, the one counts that exceeds the least coefficient by most, times its words.

        So a whole licence comes before its first sentence, and of two alike in length the more similar one.
        """
        row, starts, raw = _bigrams(text)
        if not len(row):
            return []
        place = np.minimum(np.searchsorted(self.known, row), len(self.known) - 1)
        at_hand = self.holds[place[self.known[place] == row]].sum(axis=0)
        found = []
        for (name, pairs, length, version), n in zip(self.templates, at_hand):
            # Of a template with n bigrams, a Dice coefficient d needs n * d / (2 - d) at least.
            needed = length * self.least / (2 - self.least)
            if n < needed or len(row) < needed:
                continue
            hits = np.concatenate(([0], np.cumsum(_member(row, pairs))))
            size = min(length, len(row))
            inside = hits[size:] - hits[:-size]
            for start in np.flatnonzero(inside >= needed):
                dice = self._dice(row[start:start + size], pairs)
                if dice >= self.least and version in (None, self._version(raw, starts, int(start), size)):
                    found.append(((self.least - dice) * size, -dice, -size, int(start), name))
        chosen: list[dict] = []
        taken = np.zeros(len(starts), bool)
        for _, dice, size, start, name in sorted(found):
            if not taken[start:start + 1 - size].any():
                taken[start:start + 1 - size] = True
                chosen.append({"licence": name, "dice": -dice, "first_word": start, "words": 1 - size})
        return sorted(chosen, key=lambda x: x["first_word"])


def licence_notices(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, least: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lists the licence notices of every document.

    Returns the id and ``notices``, an array with ``licence``, ``dice``,
    ``first_word`` (from 0) and ``words``. It is empty for null and empty
    texts and those without a notice.
    """
    matcher = Matcher(templates, least)
    entry = pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()), ("words", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.find(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(entry))], ["id", "notices"])

    kind = docs.select(id_col).dtypes[0][1]
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, notices array<struct<licence: string, dice: double, first_word: long, words: long>>").withColumnRenamed("id", id_col)
