"""Licence statements in texts, recognised by their sentences.

Where a sentence of the text begins with the opening words of a known licence
sentence, it is normalised to its lower-case words and looked up among them.
What remains is a short sequence of sentence identifiers; a licence is found
where its rule, an ordered list of identifiers, stands in that sequence with no
other known sentence in between. SPDX lines name their licences themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import licence_notices
from shelfwise.llm.arrow_text import text_slices

#: Known licence sentences by identifier, as the licences' own notices word them.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-use": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "by-nc-short": "Licensed under CC BY-NC 4.0.",
    "by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "by-short": "Licensed under CC BY 4.0.",
    "by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "reserved": "All rights reserved.",
}

#: Licences by SPDX identifier (or LicenseRef) with the sentence sequences that state them.
RULES = {
    ("apache-short",): "Apache-2.0",
    ("apache-use", "apache-copy", "apache-as-is"): "Apache-2.0",
    ("apache-use",): "Apache-2.0",
    ("mit-short",): "MIT",
    ("mit-licensed",): "MIT",
    ("mit-grant", "mit-notice"): "MIT",
    ("gpl3-short",): "GPL-3.0-only",
    ("gpl-free", "gpl-hope"): "GPL-3.0-or-later",
    ("gpl-free",): "GPL-3.0-or-later",
    ("by-nc-short",): "CC-BY-NC-4.0",
    ("by-nc-long",): "CC-BY-NC-4.0",
    ("by-short",): "CC-BY-4.0",
    ("by-long",): "CC-BY-4.0",
    ("reserved",): "LicenseRef-all-rights-reserved",
}

SENTENCES |= licence_notices.SENTENCES
RULES |= licence_notices.RULES

_WORD, _ANY_WORD = re.compile(r"[a-z0-9]+"), re.compile(r"[a-zA-Z0-9]+")
#: Identifiers of SPDX lines begin with this.
SPDX = "spdx:"
#: A name inside a sentence has at most so many words.
_NAME_WORDS = 60
_OPENING_WORDS = 3
#: Spaces and comment marks may stand before a sentence; its lines may be wrapped.
_BEFORE = frozenset(" \t\r\f\v\u00a0#*/;%!<>|\"'-")
_BEGIN = r"(?<![^\s#*/;%!<>|\"'-])"
#: Within a line, a sentence follows the end of another one or a comment mark, and a space.
_BREAK = re.compile(r"(?:[.!?:;#*/]|--)[\"']*\s")
#: A known sentence ends there, or goes on after a dash, a comma or a bracket.
_END = re.compile(r"[\"')\]]*(?:[.!?:;,]|\s*\n|\s*\Z|\s+[-\u2013\u2014(])")
_STOP = re.compile(r"[.!?](?=\s|\Z)|\n\s*\n|\Z")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.I)
_SPDX_LICENCE = re.compile(r"(?<![\w.+-])(?!(?:AND|OR|WITH)\b)(?<!WITH )[A-Za-z0-9][\w.+-]*[\w+]")


def normalised(sentence: str) -> list[str]:
    """Lower-case words and numbers, without the marks and spaces between them."""
    return _WORD.findall(sentence.lower())


def _begins_sentence(text: str, start: int) -> bool:
    """Whether only spaces and comment marks part ``start`` from a line's start or a sentence's end."""
    at = start
    while at and text[at - 1] in _BEFORE:
        at -= 1
    return at == 0 or text[at - 1] == "\n" or _BREAK.search(text, at - 1, start) is not None


class SentenceRules:
    """Maps sentences to identifiers and matches their sequence against ordered rules."""

    def __init__(self, sentences: dict[str, str], rules: dict[tuple[str, ...], str]):
        self.whole: dict[tuple[str, ...], str] = {}
        self.named: dict[tuple[str, ...], list[tuple[list[list[str]], str]]] = {}
        lengths: dict[tuple[str, ...], set[int]] = {}
        for name, text in sentences.items():
            parts = [normalised(part) for part in text.split("{name}")]
            opening = tuple(parts[0][:_OPENING_WORDS])
            lengths.setdefault(opening, set())
            if len(parts) > 1:
                self.named.setdefault(opening, []).append((parts, name))
            else:
                self.whole[tuple(parts[0])] = name
                lengths[opening].add(len(parts[0]))
        self.lengths = {opening: sorted(n, reverse=True) for opening, n in lengths.items()}
        self.longest = max([len(words) for words in self.whole] + [sum(map(len, p)) + _NAME_WORDS * len(p) for n in self.named.values() for p, _ in n])
        gap = r"[^a-zA-Z0-9]+"
        self.opening = re.compile(f"{_BEGIN}(?:{'|'.join(gap.join(o) for o in sorted(lengths))})(?![a-zA-Z0-9])", re.I)
        self.rules = sorted(rules.items(), key=lambda rule: (-len(rule[0]), rule[0]))

    def _sentence(self, text: str, start: int) -> tuple[str, int] | None:
        """Identifier and end of the longest known sentence at ``start``."""
        found = list(islice(_ANY_WORD.finditer(text, start), self.longest))
        words = [m.group().lower() for m in found]
        opening = tuple(words[:_OPENING_WORDS])
        for length in self.lengths.get(opening, []):
            name = self.whole.get(tuple(words[:length]))
            if name and len(words) >= length and _END.match(text, found[length - 1].end()):
                return name, found[length - 1].end()
        for parts, name in self.named.get(opening, []):
            at = 0
            for part in parts:
                last = at + _NAME_WORDS if at else 0
                at = next((i + len(part) for i in range(at + bool(at), last + 1) if words[i : i + len(part)] == part), 0)
                if not at:
                    break
            else:
                end = found[at - 1].end()
                return name, end if parts[-1] else _STOP.search(text, end).start()
        return None

    def sentence_ids(self, text: str) -> list[tuple[str, int, int]]:
        """(identifier, start, end) of every known sentence, in order."""
        found = []
        for opening in self.opening.finditer(text):
            if _begins_sentence(text, opening.start()) and (known := self._sentence(text, opening.start())):
                found.append((known[0], opening.start(), known[1]))
        for line in _SPDX.finditer(text):
            found += [(SPDX + m.group(), m.start(), m.end()) for m in _SPDX_LICENCE.finditer(text, line.start(1), line.end(1))]
        return sorted(found, key=lambda known: known[1])

    def licences(self, text: str) -> list[tuple[str, int, int]]:
        """(licence, start, end) of every statement; the longest rule wins, none overlap."""
        ids, at, found = self.sentence_ids(text), 0, []
        while at < len(ids):
            for names, licence in self.rules:
                if tuple(name for name, _, _ in ids[at : at + len(names)]) == names:
                    found.append((licence, ids[at][1], ids[at + len(names) - 1][2]))
                    at += len(names)
                    break
            else:
                if ids[at][0].startswith(SPDX):
                    found.append((ids[at][0].removeprefix(SPDX), *ids[at][1:]))
                at += 1
        return found


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: dict[tuple[str, ...], str] = RULES) -> DataFrame:
    """Licence statements of every row of ``docs`` (doc_id, text), from its whole text.

    Returns doc_id; licences, the distinct licences in order of their names; and
    statements, each with its licence, start and end in code points. Null and
    empty texts, and texts without a statement, have empty lists. Repeated rows
    are scanned each, and an empty table gives an empty result. Texts of any
    length are read whole.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    statement = pa.struct({"licence": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = SentenceRules(sentences, rules)
        for batch in batches:
            for part in text_slices(batch):
                found = [known.licences(t) if t else [] for t in part["text"].to_pylist()]
                names = pa.array([sorted({licence for licence, _, _ in f}) for f in found], pa.list_(pa.string()))
                rows = pa.array([[dict(zip(("licence", "start", "end"), s, strict=True)) for s in f] for f in found], pa.list_(statement))
                yield pa.RecordBatch.from_arrays([part["doc_id"], names, rows], names=["doc_id", "licences", "statements"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scanned, f"doc_id {kind}, licences array<string>, statements array<struct<licence: string, start: long, end: long>>")
