"""Licence notices in texts: winnowed fingerprints pick candidates, banded alignment measures them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dinerlake.llm.words import run_hashes

_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
          "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
          "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
          "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
          "DEALINGS IN THE SOFTWARE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission. ")
_BSD_AS_IS = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
              "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
              "PARTICULAR PURPOSE ARE DISCLAIMED.")
_GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
# Notices looked for, by licence.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("Apache-1.1", "The Apache Software License, Version 1.1"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software. " + _AS_IS),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Licensed under the ISC License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", _BSD + _BSD_AS_IS),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_AS_IS),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License"),
    *((name, f"licensed under the GNU {title} Public License, version {version}{more}")
      for name, title, version in _GNU for more in (("",) if "." in version else ("", ".0"))),
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
             f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
             "(at your option) any later version.") for name, title, version in _GNU),
    *((f"CC-{code}-{version}", text) for code, title in _CREATIVE_COMMONS
      for version, scope in (("4.0", "International"), ("3.0", "Unported")) for text in (
          f"Licensed under CC {code} {version}", f"licensed under a Creative Commons {title} {version} {scope} License")),
)
# Words that name a licence or its variant, besides version numbers and the terms of Creative Commons licences.
NAMES = {b"affero", b"apache", b"boost", b"eclipse", b"gnu", b"isc", b"lesser", b"library", b"mit", b"mozilla"}
# Words in a fingerprint, and neighbouring fingerprints of which the smallest is kept: every
# common passage of RUN_WORDS + WINDOW - 1 words is noticed.
RUN_WORDS = 3
WINDOW = 2
# Notices of fewer words are noticed by any two neighbouring words, unless both are common ones.
SHORT_NOTICE = 14
COMMON = {b"a", b"and", b"in", b"is", b"of", b"or", b"the", b"this", b"to", b"under"}
# Words that may be missing or added on the way through a notice, and the least share that must match.
BAND = 4
LEAST_COVERAGE = 0.8

_PUNCTUATION = b".,;:!?()\"'"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Notice(NamedTuple):
    """A notice from ``start`` up to and without ``end``, in code points, and the share of its words found."""

    license: str
    start: int
    end: int
    coverage: float


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8").lower().translate(None, _PUNCTUATION).split()


def telling(words: list[bytes]) -> list[bytes]:
    """The words that tell a licence from its variants, in order: names, terms and versions such as 2.0 (here 20)."""
    return [word for before, word in zip([b""] + words, words) if word in NAMES or word.startswith(b"attribution")
            or before == b"cc" or (before == b"version" and word[:1].isdigit()) or (len(word) == 2 and word.isdigit())]


def winnow(words: list[bytes], length: int = RUN_WORDS, window: int = WINDOW) -> np.ndarray:
    """The smallest fingerprint of each window, by the window's place."""
    runs = run_hashes(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), length)
    for _ in range(window - 1):
        runs = np.minimum(runs[:-1], runs[1:]) if len(runs) > 1 else runs
    return runs


class LicenseIndex:
    """An inverted index from fingerprints to notices and the places they have there."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES):
        self.templates = [(name, _words(text)) for name, text in templates]
        self.telling = [telling(words) for _, words in self.templates]
        self.places = defaultdict(list)
        for number, (_, words) in enumerate(self.templates):
            if len(words) < SHORT_NOTICE:
                marks = [(place, mark) for place, mark in enumerate(winnow(words, 2, 1).tolist()) if not COMMON.issuperset(words[place:place + 2])]
            else:
                marks = enumerate(winnow(words).tolist())
            for place, mark in marks:
                self.places[mark].append((number, place))
        self.marks = np.array(sorted(self.places), np.uint64)

    def _starts(self, marks: np.ndarray) -> set[tuple[int, int]]:
        """Notices with a fingerprint in a text, and where they would start."""
        near = np.minimum(np.searchsorted(self.marks, marks), len(self.marks) - 1)
        hits = np.nonzero(self.marks[near] == marks)[0]
        return {(number, hit - place) for hit in hits.tolist() for number, place in self.places[int(marks[hit])]}

    def scan(self, text: str | None) -> list[Notice]:
        """All notices in a text, by start. Of notices that overlap, the one with most matched words counts.

        The words that tell variants apart must be the notice's own, whatever else differs.
        """
        words = _words(text or "")
        starts = sorted(self._starts(winnow(words)) | self._starts(winnow(words, 2, 1)))
        found, last = [], (-1, 0)
        for number, start in starts:
            if number == last[0] and start - last[1] <= BAND:  # the band around the last start covers this one
                continue
            last = (number, start)
            name, template = self.templates[number]
            matched, first, end = _align(template, words, start)
            if matched >= LEAST_COVERAGE * len(template) and telling(words[first:end + 1]) == self.telling[number]:
                found.append((matched, -first, end, name, matched / len(template)))
        if not found:
            return []
        # Punctuation standing alone is no word here, as in _words.
        spans = [m.span() for m in _WORD.finditer(text) if m[0].strip(_PUNCTUATION.decode())]
        taken, notices = [], []
        for _, first, end, name, coverage in sorted(found, reverse=True):
            if all(end < a or -first > b for a, b in taken):
                taken.append((-first, end))
                notices.append(Notice(name, spans[-first][0], spans[end][1], round(coverage, 4)))
        return sorted(notices, key=lambda notice: notice.start)


def _align(template: list[bytes], words: list[bytes], start: int) -> tuple[int, int, int]:
    """Most words matched in order, and the first and last of them in the text, near one diagonal.

    Row i holds, for each place within the band around start + i, the best
    alignment of the first i words of the notice that ends there or before.
    """
    none = (0, 0, 0)
    above = {}
    for i, word in enumerate(template):
        row, left = {}, none
        for j in range(max(0, start + i - BAND), min(len(words), start + i + 2 * BAND + 1)):
            best = max(left, above.get(j, none))
            if words[j] == word:
                matched, first, _ = above.get(j - 1, none)
                # Ties go to the later start, so that a match stays as short as it can be.
                best = max(best, (matched + 1, first if matched else -j, -j))
            row[j] = left = best
        above = row
    matched, first, end = max(above.values(), default=none)
    return matched, -first, -end


def _scanned(index: LicenseIndex) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [index.scan(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "licenses": [sorted({n.license for n in notices}) for notices in found],
                "coverage": [max((n.coverage for n in notices), default=0.0) for notices in found],
                "notices": [[n._asdict() for n in notices] for notices in found]})
    return run


def license_report(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``doc_id, licenses, coverage, notices`` for every row of ``docs(doc_id, text)``.

    ``notices`` lists each licence notice with its place in code points and the
    share of its words that match in order; ``licenses`` are their distinct
    licences and ``coverage`` the largest share (0 without any). Case and
    punctuation don't matter. Null and empty texts have no notices. Other columns
    are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        _scanned(LicenseIndex(templates)),
        "doc_id long, licenses array<string>, coverage double, "
        "notices array<struct<license:string,start:long,end:long,coverage:double>>")
