"""License notices found by conditional compression.

A block of text that repeats a notice compresses to almost nothing when the
notice serves as the dictionary.  Blocks around words that notices use are
compressed with every template, the templates are ranked by the bytes they
save, and the best one whose wording really agrees is reported with the
differences.  What is left of the block on both sides is searched again, so
notices that stand together are all found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notices as they are usually worded, by SPDX name.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Redistribution and use in source and binary forms, "
                     "with or without modification, are permitted provided that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Released under CC0 1.0 Universal."],
    "LicenseRef-all-rights-reserved": ["All rights reserved."],
    **{f"{short}-{version}.0": [f"This work is licensed under the GNU {name}General Public License, version {version}."]
       for short, name, versions in (("GPL", "", (2, 3)), ("LGPL", "Lesser ", (3,)), ("AGPL", "Affero ", (3,)))
       for version in versions},
    **{f"CC-{kind}-{version}": [f"Licensed under CC {kind} {version}."]
       for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")},
}

# The file headers of GNU licenses: what they call the work, and the license with its version.
for _short, _work, _name, _version in (
        ("GPL-2.0", "program", "", "2"), ("GPL-3.0", "program", "", "3"), ("LGPL-2.1", "library", "Lesser ", "2.1"),
        ("LGPL-3.0", "library", "Lesser ", "3"), ("AGPL-3.0", "program", "Affero ", "3")):
    TEMPLATES.setdefault(_short, []).append(
        f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the GNU {_name}General "
        f"Public License as published by the Free Software Foundation, either version {_version} of the License")
# Creative Commons licenses by their long names.
for _kind, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("3.0 Unported", "4.0 International"):
        TEMPLATES[f"CC-{_kind}-{_version[:3]}"].append(f"Creative Commons {_long} {_version} License")
# One line that names the license, as tools write it.
for _name in [n for n in TEMPLATES if not n.startswith("LicenseRef")]:
    TEMPLATES[_name] += [f"SPDX-License-Identifier: {_name}{end}" for end in ("", *("-only", "-or-later") * ("GPL" in _name))]

CLUE = r"(?i)licen[sc]e|creative commons|rights reserved|hereby granted|redistribution and use|public domain|\bCC0\b"
_CLUE = re.compile(CLUE)
_WORD = re.compile(r"\w+(?:\.\w+)*")
# Words that may differ without changing the license.
FILLER = frozenset("""a all and any are as associated by copy copying released distributed licensed license licenses
    under is in of on or the this these terms to with work software program code document file source project see
    version v subject""".split())
BEFORE, AFTER = 160, 600  # characters around a clue that make a block
LONGEST = 360  # characters that a notice takes from its clue on, with indents and comment signs
# The clauses that tell the BSD licenses apart, and what ends their list of conditions.
_BSD_CLAUSE = re.compile(r"(?i)(?P<names>endorse\W+or\W+promote)|(?P<adverts>advertising\W+materials\W+mentioning)|"
                         r"software\W+is\W+provided|redistribution\W+and\W+use")
_PARAGRAPH_END = re.compile(r"\n[^\S\n]*\n")
LEAST_MATCH = 0.8


@cache
def _compressors() -> list[tuple[str, list[str], zstandard.ZstdCompressor]]:
    made = []
    for name, notices in TEMPLATES.items():
        for notice in notices:
            dictionary = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            made.append((name, _WORD.findall(notice.lower()), zstandard.ZstdCompressor(
                level=3, dict_data=dictionary, write_content_size=False)))
    return made


def match_license(block: str) -> tuple[str, int, list[str], list[str]] | None:
    """License, bytes saved, and words that the block lacks or has besides."""
    found = find_notice(block)
    return found and found[2:]


def find_notice(block: str) -> tuple[int, int, str, int, list[str], list[str]] | None:
    """Start and end of the notice in a block, and what ``match_license`` tells of it.

    Templates are tried from the one that saves most.  One is confirmed if
    most of its words come in order and no telling word is missing or replaced.
    """
    data = block.encode()
    plain = len(zstandard.ZstdCompressor(level=3, write_content_size=False).compress(data))
    ranked = sorted(((plain - len(c.compress(data)), k) for k, (_, _, c) in enumerate(_compressors())),
                    key=lambda x: (-x[0], x[1]))
    places = list(_WORD.finditer(block))
    words = [m[0].lower() for m in places]
    for saved, k in ranked:
        if saved <= 0:
            return None
        name, notice, _ = _compressors()[k]
        parts = [m for m in SequenceMatcher(None, notice, words, autojunk=False).get_matching_blocks() if m.size]
        if not parts:
            continue
        # From the longest common part on, words farther off belong to the notice
        # only if nothing but filler lies between.
        first = last = max(range(len(parts)), key=lambda n: parts[n].size)
        between = lambda n: words[parts[n].b + parts[n].size:parts[n + 1].b]
        while first and FILLER.issuperset(between(first - 1)):
            first -= 1
        while last + 1 < len(parts) and FILLER.issuperset(between(last)):
            last += 1
        kept = {at for m in parts[first:last + 1] for at in range(m.a, m.a + m.size)}
        missing = [w for at, w in enumerate(notice) if at not in kept]
        if len(missing) <= (1 - LEAST_MATCH) * len(notice) and FILLER.issuperset(missing):
            added = [w for n in range(first, last) for w in between(n)]
            return (places[parts[first].b].start(), places[parts[last].b + parts[last].size - 1].end(),
                    name, saved, missing, added)
    return None


def _all_in(block: str, at: int) -> Iterator[tuple[int, int, str, int, list[str], list[str]]]:
    """All notices of a block that starts at ``at``, in order."""
    found = find_notice(block) if _CLUE.search(block) else None
    if found:
        start, end, *rest = found
        yield from _all_in(block[:start], at)
        yield at + start, at + end, *rest
        yield from _all_in(block[end:], at + end)


def bsd_form(text: str, at: int) -> str:
    """Which BSD license a text has whose conditions start at ``at``."""
    form = "BSD-2-Clause"
    for clause in _BSD_CLAUSE.finditer(text, at):
        if clause["adverts"]:
            return "BSD-4-Clause"
        if not clause["names"]:
            break
        form = "BSD-3-Clause"
    return form


def notices(text: str) -> Iterator[tuple[int, str, int, list[str], list[str]]]:
    """Place, license, bytes saved, missing and added words of every notice.

    Blocks run over line ends but stay within one paragraph.  They overlap by the
    length of a notice, so none is cut in two.
    """
    searched = told = 0
    for clue in _CLUE.finditer(text):
        if clue.start() < searched:
            continue
        low = max(clue.start() - BEFORE, told)
        for gap in _PARAGRAPH_END.finditer(text, low, clue.start()):
            low = gap.end()
        stop = _PARAGRAPH_END.search(text, clue.end(), clue.end() + AFTER)
        end = stop.start() if stop else min(len(text), clue.end() + AFTER)
        for start, told, name, *rest in _all_in(text[low:end], low):
            if name == "BSD-2-Clause" and "redistribution" in text[start:told].lower():
                name = bsd_form(text, told)
            yield start, name, *rest
        searched = max(told, end if stop or end == len(text) else end - LONGEST)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for k, text in enumerate(batch.column(1)):
            for notice in notices(text.as_py()):
                rows.append(k)
                found.append(notice)
        columns = list(zip(*found)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())),
             *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.list_(pa.string()),
                                                         pa.list_(pa.string()))))],
            names=["doc_id", "position", "license", "bytes_saved", "missing", "added"])


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each license notice in each whole text.

    Returns ``doc_id``, ``position`` (characters before the notice), ``license``,
    ``bytes_saved``, and the words that the notice's wording has ``missing`` or
    ``added``.  Texts without a notice, null and empty ones give no rows;
    repeated rows give their notices again.  Other columns are not read.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = plain.schema["doc_id"].dataType.simpleString()
    return plain.where(F.col("text").rlike(CLUE)).mapInArrow(
        _scan, f"doc_id {kind}, position long, license string, bytes_saved long, missing array<string>, "
               "added array<string>")
