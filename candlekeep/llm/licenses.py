"""Licence notices in documents, by conditional compression against templates.

Words such as "license" or "copyright" mark candidate blocks. Each block is compressed with every
template as a raw dictionary, and templates are ranked by how much smaller that makes it. The first
in this order that is confirmed word by word wins: at most ``DIFFERENT`` of the template's words may
differ. The words that identify its licence (name, clause, version) must all be there, with nothing
between them, so a neighbour isn't taken for it, whether or not the neighbour has a template. Lines
with SPDX identifiers are read as they are.

A null or empty text has no notices. Equal reductions go to the template that is listed first.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from candlekeep.llm.texts import map_texts, read_documents

_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
    " conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and"
    " the following disclaimer in the documentation and/or other materials provided with the distribution."
)
#: Usual wordings of licence notices, by SPDX identifier. Braces hold words that identify the licence.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}"),
    ("MIT", "Released under the {MIT License}"),
    ("MIT", "Licensed under the {MIT License}"),
    ("MIT", "Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software"),
    ("ISC", "Released under the {ISC License}"),
    ("ISC", "Licensed under the {ISC License}"),
    ("ISC", "Permission to {use, copy, modify}, and/or distribute this software for any purpose with or without fee is hereby granted"),
    *((name, f"This work is licensed under the {{{title}}}, version {{{version}}}") for name, title, version in _GNU),
    *((name, f"Licensed under the {{{title}}}, version {{{version}}}") for name, title, version in _GNU),
    *(
        (
            name,
            f"you can redistribute it and/or modify it under the terms of the {{{title}}} as published by the Free Software Foundation,"
            f" either version {{{version}}} of the License, or (at your option) any later version",
        )
        for name, title, version in _GNU
    ),
    *(
        (name, f"under the terms of the {{{title}}} version {{{version}}} as published by the Free Software Foundation")
        for name, title, version in _GNU
    ),
    ("BSD-2-Clause", "Licensed under the {BSD 2-Clause} License"),
    ("BSD-3-Clause", "Licensed under the {BSD 3-Clause} License"),
    ("BSD-2-Clause", f"{_BSD} {{THIS SOFTWARE IS PROVIDED}}"),
    ("BSD-3-Clause", f"{_BSD} 3. {{Neither the name}} of the copyright holder nor the names of its contributors may be used to endorse"),
    # The first sentence alone doesn't tell which.
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This file is subject to the terms of the {Mozilla Public License}, version {2.0}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    ("EPL-1.0", "made available under the terms of the {Eclipse Public License} v{1.0}"),
    ("EPL-2.0", "made available under the terms of the {Eclipse Public License} {2.0}"),
    *(
        (f"CC-{code}-{version}", text)
        for version in ("4.0", "3.0", "2.5", "2.0")
        for code, title in _CREATIVE_COMMONS
        for text in (f"Licensed under {{CC {code} {version}}}", f"licensed under a {{Creative Commons {title} {version}}} International License")
    ),
    ("CC0-1.0", "Dedicated to the public domain under {CC0 1.0}"),
    ("all-rights-reserved", "Copyright {All rights reserved}"),
    ("all-rights-reserved", "{All rights reserved}"),
)
_IDENTIFIER = r"[A-Za-z0-9]+(?:[.-]+[A-Za-z0-9]+)*\+?"
#: A line that names its licences by their SPDX identifiers; and each of them, without exceptions to a licence.
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t(]*{_IDENTIFIER}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_IDENTIFIER})*")
NAMED = re.compile(rf"(?<=[ \t(:])(?<!WITH[ \t])(?!(?:AND|OR|WITH)[ \t(]){_IDENTIFIER}")
CUE = re.compile(
    r"[Ll]icen[sc]e|LICEN[SC]E|[Cc]opyright|COPYRIGHT|CC0|[Pp]ermission (?:is hereby|to use)|[Rr]edistribution and use|[Aa]ll rights reserved"
)
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
#: Share of a template's words that may differ.
DIFFERENT = 0.2
#: Words of a block on either side of its cue; a template is tried on the shortest block that it fits in.
REACHES = (16, 48, 160)


def compared(word: str) -> str:
    """A word as it is compared: "v2.0", "2.0" and "2" are one version, and "licence" is "license"."""
    return re.sub(r"^v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)*$", r"\1", word.lower().replace("licence", "license"))


@dataclass(frozen=True)
class Template:
    license: str
    words: list[str]
    #: First and last (exclusive) of each run of words that identify the licence.
    marked: list[tuple[int, int]]


def template(license: str, text: str) -> Template:
    words: list[str] = []
    marked = []
    for k, part in enumerate(re.split("[{}]", text)):
        start = len(words)
        words += [compared(w) for w in WORD.findall(part)]
        if k % 2:
            marked.append((start, len(words)))
    return Template(license, words, marked)


@dataclass(frozen=True)
class Notice:
    license: str
    start: int
    end: int
    differences: int


def _compressor(known: bytes | None = None) -> zstandard.ZstdCompressor:
    options = {"level": 3, "write_content_size": False, "write_dict_id": False}
    if known is None:
        return zstandard.ZstdCompressor(**options)
    content = zstandard.ZstdCompressionDict(known + b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=content, **options)


class Matcher:
    """The templates as dictionaries, made where they are used."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> None:
        self.templates = [template(name, text) for name, text in templates]
        #: Characters of a block before and after its cue: the longest template, with words that differ.
        self.reach = int(max(len(text) for _, text in templates) * (1 + DIFFERENT))
        self.coders = [_compressor(" ".join(t.words).encode()) for t in self.templates]
        self.reaches = [next((r for r in REACHES if len(t.words) * (1 + DIFFERENT) < r), REACHES[-1]) for t in self.templates]
        self.plain = _compressor()

    def ranked(self, words: list[str], cue: int) -> list[int]:
        """Templates that make the block around word ``cue`` smaller, by how much they do."""
        blocks = {r: " ".join(words[max(0, cue - r) : cue + r]).encode() for r in set(self.reaches)}
        sizes = {r: len(self.plain.compress(block)) for r, block in blocks.items()}
        saved = [sizes[r] - len(coder.compress(blocks[r])) for r, coder in zip(self.reaches, self.coders, strict=True)]
        return sorted((i for i, n in enumerate(saved) if n > 0), key=lambda i: -saved[i])

    def confirm(self, words: list[str], cue: int) -> tuple[int, int, int, int] | None:
        """Differing words, template, and the first and last word of the notice around word ``cue``, for the template
        that makes the block smallest among those whose wording is there."""
        there = set(words)
        for i in self.ranked(words, cue):
            wanted, marked = self.templates[i].words, self.templates[i].marked
            if not all(there.issuperset(wanted[a:b]) for a, b in marked):
                continue
            found = []
            most = int(len(wanted) * (1 + DIFFERENT)) + 1
            begin = max(0, cue - most)
            near = words[begin : cue + most]
            runs = [m for m in SequenceMatcher(None, wanted, near, autojunk=False).get_matching_blocks() if m.size]
            # A word that also occurs far from the notice isn't part of it.
            for x in range(len(runs)):
                same = 0
                for y in range(x, len(runs)):
                    same += runs[y].size
                    first, last = begin + runs[x].b, begin + runs[y].b + runs[y].size
                    differences = max(len(wanted), last - first) - same
                    if differences <= DIFFERENT * len(wanted) and first <= cue < last:
                        if all(any(m.a <= a and b <= m.a + m.size for m in runs[x : y + 1]) for a, b in marked):
                            found.append((differences - same, differences, i, first, last))
            if found:
                return min(found)[1:]
        return None

    def notices(self, text: str | None) -> list[Notice]:
        """Notices of a text in order; they don't overlap."""
        out: list[Notice] = []
        end = 0
        for cue in CUE.finditer(text or ""):
            if cue.start() < end:
                continue
            if line := SPDX.match(text, max(end, cue.start() - len("SPDX-"))):
                start = line.start()
                for name in NAMED.finditer(text, line.start() + len("SPDX-License-Identifier:"), line.end()):
                    end = name.end()
                    out.append(Notice(re.sub(r"-only$|-or-later$|\+$", "", name[0]), start, end, 0))
                    start = end
                end = line.end()
                continue
            begin = max(end, cue.start() - self.reach)
            words = list(WORD.finditer(text, begin, cue.end() + self.reach))
            at = next((i for i, w in enumerate(words) if w.end() > cue.start()), 0)
            if best := self.confirm([compared(w[0]) for w in words], at):
                differences, i, first, last = best
                end = words[last - 1].end()
                out.append(Notice(self.templates[i].license, words[first].start(), end, differences))
        return out


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_notices, licenses (distinct, sorted), differences from the templates' wording, and
    spans (license:start:end in code points)."""
    made: list[Matcher] = []

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        if not made:
            made.append(Matcher())
        found = [made[0].notices(t) for t in part.column("text").to_pylist()]
        return pa.record_batch(
            [
                part.column("doc_id"),
                pa.array([len(x) for x in found], pa.int64()),
                pa.array([",".join(sorted({n.license for n in x})) for x in found], pa.string()),
                pa.array([sum(n.differences for n in x) for x in found], pa.int64()),
                pa.array([",".join(f"{n.license}:{n.start}:{n.end}" for n in x) for x in found], pa.string()),
            ],
            ["doc_id", "n_notices", "licenses", "differences", "spans"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), work, f"doc_id {kind}, n_notices long, licenses string, differences long, spans string")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licenses(read_documents(spark, root))
