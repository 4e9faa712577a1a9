"""License scans by conditional compression.

A text that repeats a license's wording compresses better when the license is
given to the compressor as a dictionary. Paragraphs of a document that mention
licensing are compressed with each template in turn; all templates that save
size are then compared with them word by word, and the differences confirm or
reject them: some wording may differ, but never a license's name, its version or
number of clauses, nor a word like "not".
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.shipping import ship_package
from tickloom.sources.tables import read_table

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
#: Usual notices and telling passages of common licenses.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD_CONDITIONS + " Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD_CONDITIONS],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
}
CUE = r"(?i)licen[cs]e|copyright|permission|redistribut|warrant|free software"
#: Paragraphs with a cue form one block if at most this many lines lie between.
MAX_GAP = 2
#: Blocks are compressed in pieces of so many characters that overlap by more
#: than a notice, so what a short notice saves stands out in a long block.
PIECE, OVERLAP = 2_000, 800
#: A template is confirmed if its words and the block's differ in at most this
#: share of the template's words.
MAX_DIFFERENCE = 0.2
#: Words that tell licenses apart, or turn a notice into its opposite. They and numbers must be the same.
TELLING = set("""
    affero apache attribution bsd by cc commons creative gnu isc lesser mit mozilla nc nd noncommercial noderivatives noderivs sa
    sharealike zero one two three four clause not no never without
""".split())
#: Words that deny the notice they precede.
DENYING = {"not", "never", "longer", "cannot", "t"}


def candidate_blocks(text: str) -> list[str]:
    """Runs of whole paragraphs that mention licensing."""
    lines = text.split("\n")
    blocks: list[list[int]] = []
    for i, line in enumerate(lines):
        if (blocks and i < blocks[-1][1]) or not re.search(CUE, line):
            continue
        first, end = i, i + 1
        while first and lines[first - 1].strip():
            first -= 1
        while end < len(lines) and lines[end].strip():
            end += 1
        if blocks and first - blocks[-1][1] <= MAX_GAP:
            blocks[-1][1] = end
        else:
            blocks.append([first, end])
    return ["\n".join(lines[a:b]) for a, b in blocks]


def words_of(text: str) -> list[str]:
    """Lower-cased words; a version number is one word, and 2.0 is the same as 2."""
    return [re.sub(r"(\.0)+$", "", word) for word in re.findall(r"\d+(?:\.\d+)*|[^\W\d]+", text.lower())]


def telling_words(words: list[str]) -> list[str]:
    return sorted(word for word in words if word in TELLING or word[0].isdigit())


def differences(passage: list[str], words: list[str], anywhere: bool) -> list[int]:
    """Word edits between the passage and the words up to each place.

    With ``anywhere``, the passage may begin at any word, else at the first.
    The columns of the edit distance table are kept as bits (Myers' method).
    """
    masks: dict[str, int] = {}
    for i, word in enumerate(passage):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top, n = (1 << len(passage)) - 1, 1 << (len(passage) - 1), len(passage)
    up, down, found = full, 0, []
    for word in words:
        same = masks.get(word, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        n += bool(more & top) - bool(less & top)
        more, less, same = (more << 1 | (not anywhere)) & full, less << 1 & full, same | down
        up, down = less | (full & ~(same | more)), more & same
        found.append(n)
    return found


def occurrences(passage: list[str], words: list[str]) -> list[tuple[int, int, int]]:
    """Where the passage stands among the words with few enough differences:
    their number, first word and end."""
    most, telling = int(MAX_DIFFERENCE * len(passage)), telling_words(passage)
    if not passage or len(passage) - sum(map(set(words).__contains__, passage)) > most:
        return []
    counts, found = differences(passage, words, True), []
    for end, n in enumerate(counts, 1):
        # the best place around, the first of equal ones
        if n <= most and n < min(counts[max(0, end - 1 - most):end - 1], default=n + 1) and n <= min(counts[end:end + most], default=n):
            back = differences(passage[::-1], words[max(0, end - len(passage) - n):end][::-1], False)
            first = end - 1 - back.index(n)
            if telling_words(words[first:end]) == telling and not DENYING & set(words[max(0, first - 2):first]):
                found.append((n, first, end))
    return found


class LicenseMatcher:
    """Compares blocks with templates; remembers blocks seen before."""

    def __init__(self, templates: dict[str, list[str]]):
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.words = {name: [words_of(p) for p in passages] for name, passages in templates.items()}
        self.given = {
            name: zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
                "\n".join(passages).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for name, passages in templates.items()}
        self.seen: dict[str, list[tuple[str, float, int]]] = {}

    def match(self, block: str) -> list[tuple[str, float, int]]:
        """Licenses in text order, each with the share of the size saved and
        the number of differing words."""
        if block not in self.seen:
            if len(self.seen) > 10_000:
                self.seen.clear()
            self.seen[block] = self._match(block)
        return self.seen[block]

    def savings(self, block: str) -> dict[str, float]:
        """The largest share of a piece's compressed size that each template saves."""
        pieces = [block[at:at + PIECE].encode() for at in range(0, max(1, len(block) - OVERLAP), PIECE - OVERLAP)]
        alone = [len(self.plain.compress(piece)) for piece in pieces]
        return {name: max(1 - len(c.compress(piece)) / n for piece, n in zip(pieces, alone)) for name, c in self.given.items()}

    def _match(self, block: str) -> list[tuple[str, float, int]]:
        words = words_of(block)
        found = [(n - len(passage), -saved, name, n, first, end)
                 for name, saved in self.savings(block).items() if saved > 0
                 for passage in self.words[name] for n, first, end in occurrences(passage, words)]
        # Similar licenses match the same words: the one that explains most of them has them.
        chosen: list[tuple] = []
        for own in sorted(found):
            if all(min(own[5], x[5]) - max(own[4], x[4]) <= own[3] + x[3] for x in chosen):
                chosen.append(own)
        licenses: dict[str, tuple[str, float, int]] = {}
        for _, saved, name, n, _, _ in sorted(chosen, key=lambda x: x[4]):
            if name not in licenses or n < licenses[name][2]:
                licenses[name] = (name, -saved, n)
        return list(licenses.values())


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, text: str = "text",
                  id_column: str = "doc_id") -> DataFrame:
    """Find license notices in every whole text.

    Returns one row per input row: the id column, ``n_blocks`` (blocks that
    mention licensing) and ``licenses``, an array of the confirmed ones in
    text order with ``license``, ``block`` (its wording), ``size_saved``
    (share of the compressed size) and ``n_differences`` (words). Null and
    empty texts have no block. Texts without a cue stay in the JVM's hands:
    only the others' wording is sent to Python.
    """
    ship_package(docs.sparkSession)
    chosen = templates or TEMPLATES

    def scan(frames):
        matcher = LicenseMatcher(chosen)
        for frame in frames:
            counts, found = [], []
            for value in frame["text"]:
                blocks = candidate_blocks(value) if isinstance(value, str) else []
                counts.append(len(blocks))
                found.append([{"license": name, "block": block, "size_saved": saved, "n_differences": n}
                              for block in blocks for name, saved, n in matcher.match(block)])
            yield pd.DataFrame({"id": frame["id"], "n_blocks": counts, "licenses": found})

    narrow = docs.select(docs[id_column].cast("long").alias("id"),
                         F.when(docs[text].rlike(CUE), docs[text]).alias("text"))
    schema = "id long, n_blocks int, licenses array<struct<license string, block string, size_saved double, n_differences int>>"
    return narrow.mapInPandas(scan, schema).withColumnRenamed("id", id_column)


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
