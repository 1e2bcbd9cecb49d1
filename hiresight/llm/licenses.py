"""License notices in texts: winnowed fingerprints pick candidates, alignment confirms them.

Templates and texts are read as words without case and punctuation. Of every few consecutive
word triples of a template the one with the smallest hash is a fingerprint; these form an
inverted index, in which every triple of a text is looked up. Where enough fingerprints of a
template lie together, those in the template's order are chained, and the words between each two
are aligned inside a narrow band. That gives the share of the template that is there and where.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.llm.hashing import ALPHANUMERIC, FOLDED, shingle_hashes, word_hashes

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Terms of whole licences, without title, preamble, copyright line and appendix.
WHOLE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in sorted((files(__package__) / "license_texts").iterdir(), key=lambda file: file.name)
}
#: Common notices as their licences recommend or contain them, and whole licences.
TEMPLATES = {
    "All rights reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ),
    "MIT": "Released under the MIT License.",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation"
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MIT licensed": "Licensed under the MIT License.",
    "BSD notice": "Released under the BSD License.",
    "BSD licensed": "Licensed under the BSD License.",
    "ISC": "Released under the ISC License.",
    "ISC licensed": "Licensed under the ISC License.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL header": (
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation"
    ),
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "Licensed under CC0 1.0.",
    **{f"CC-{short}-4.0": f"Licensed under CC {short} 4.0." for short in CREATIVE_COMMONS},
    **{
        f"CC-{short}-4.0 notice": f"This work is licensed under a Creative Commons {name} 4.0 International License."
        for short, name in CREATIVE_COMMONS.items()
    },
    **{f"{name} tag": f"SPDX-License-Identifier: {name}" for name in WHOLE_TEXTS},
    **{f"{name} whole text": text for name, text in WHOLE_TEXTS.items()},
}
GRAM, WINDOW, BAND = 3, 2, 4
FOUND = "doc_id long, license string, coverage double, matched_words int, start int, end int"


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest gram hash of each window, and its first word; a short text keeps one.

    Any GRAM + WINDOW - 1 words in a row hold a fingerprint.
    """
    if len(words) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = shingle_hashes(words, GRAM)
    windows = np.lib.stride_tricks.sliding_window_view(grams, min(WINDOW, len(grams)))
    at = np.unique(windows.argmin(1) + np.arange(len(windows)))
    return grams[at], at


class LicenseIndex:
    """Templates by fingerprint."""

    def __init__(self, templates: Mapping[str, str]):
        self.names = list(templates)
        self.words = [word_hashes(t.encode(), ALPHANUMERIC, FOLDED)[0] for t in templates.values()]
        found = [(h, n, at) for n, words in enumerate(self.words) for h, at in zip(*fingerprints(words))]
        found.sort()
        self.hashes = np.array([h for h, _, _ in found], np.uint64)
        self.places = [(n, int(at)) for _, n, at in found]
        self.sizes = np.bincount([n for n, _ in self.places], minlength=len(self.names))

    def scan(self, text: bytes, least: float) -> list[tuple[str, float, int, int, int]]:
        """``license, coverage, matched_words, start, end`` of each notice, in characters.

        Of notices that overlap the one with more matched words counts, then the fuller one.
        """
        words, starts, ends = word_hashes(text, ALPHANUMERIC, FOLDED)
        grams = shingle_hashes(words, GRAM)
        low, high = np.searchsorted(self.hashes, grams), np.searchsorted(self.hashes, grams, "right")
        shared, found = defaultdict(list), []
        for hit in np.flatnonzero(high > low):
            for template, place in self.places[low[hit] : high[hit]]:
                shared[template].append((int(hit) - place, int(hit), place))
        for template, hits in shared.items():
            for matched, first, last in self._copies(template, words, np.array(sorted(hits)), least):
                found.append((matched, matched / len(self.words[template]), -template, first, last))
        spans, taken = [], np.zeros(len(words), bool)
        for matched, coverage, template, first, last in sorted(found, reverse=True):
            if not taken[first : last + 1].any():
                taken[first : last + 1] = True
                start, end = (len(text[:byte].decode("utf-8", "replace")) for byte in (starts[first], ends[last]))
                spans.append((self.names[-template], coverage, matched, start, end))
        return sorted(spans, key=lambda span: span[3])

    def _copies(
        self, template: int, words: np.ndarray, hits: np.ndarray, least: float
    ) -> Iterator[tuple[int, int, int]]:
        """Matched words, first and last word of each place that holds ``least`` of a template.

        ``hits`` are the shared fingerprints in order: where the template would begin, the word of
        the text and that of the template. A place is tried if a quarter of the template's
        fingerprints agree on its begin within a quarter of the template's length.
        """
        size = len(self.words[template])
        slack, needed = max(BAND, size // 4), self.sizes[template] * least / 4
        while len(hits) >= needed and len(hits):
            ends = np.searchsorted(hits[:, 0], hits[:, 0] + slack, "right")
            agreeing = ends - np.arange(len(hits))
            best = int(agreeing.argmax())
            if agreeing[best] < needed:
                return
            matched, first, last = align(self.words[template], words, in_order(hits[best : ends[best], 1:]))
            left = np.ones(len(hits), bool)
            left[best : ends[best]] = False
            if matched >= least * size:
                yield matched, first, last
                left = (hits[:, 1] < first) | (hits[:, 1] > last)
                left[best] = False
            hits = hits[left]


def in_order(hits: np.ndarray) -> list[tuple[int, int]]:
    """The most pairs of ``hits`` that rise in both numbers."""
    pairs = sorted(((int(at), int(place)) for at, place in hits), key=lambda pair: (pair[0], -pair[1]))
    lowest: list[int] = []  # by length of a chain, the smallest place at its end
    ends, before = [], []
    for n, (_, place) in enumerate(pairs):
        length = bisect_left(lowest, place)
        before.append(ends[length - 1] if length else None)
        lowest[length : length + 1] = [place]
        ends[length : length + 1] = [n]
    chain, n = [], ends[-1]
    while n is not None:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def align(template: np.ndarray, words: np.ndarray, chain: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Words of ``template`` found in order in ``words``, and the first and last of them.

    ``chain`` holds words that both have in common, as places in ``words`` and ``template``. What
    lies between two of them is aligned by itself, as is what lies before and after all.
    """
    (at, place), matched = chain[0], 0
    before, used = banded(template[:place][::-1], words[max(0, at - place - BAND) : at][::-1], BAND)
    first, matched = at - used, before
    for (at, place), (next_at, next_place) in zip(chain, chain[1:]):
        ours, theirs = template[place:next_place], words[at:next_at]
        matched += banded(ours, theirs, BAND + abs(len(ours) - len(theirs)))[0]
    at, place = chain[-1]
    rest = template[place:]
    after, used = banded(rest, words[at : at + len(rest) + BAND], BAND)
    return matched + after, first, at + used - 1


def banded(ours: np.ndarray, theirs: np.ndarray, band: int) -> tuple[int, int]:
    """Most words of ``ours`` found in order in ``theirs``, and how many words of it that takes.

    A word may stand up to ``band`` places from its own. Of alignments with as many matches the
    shortest counts.
    """
    if len(ours) <= len(theirs) and (ours == theirs[: len(ours)]).all():
        return len(ours), len(ours)
    ours, theirs = ours.tolist(), theirs.tolist()
    # For each shift: matches and minus the words taken; the largest is the best.
    before = [(0, 0)] * (2 * band + 1)
    for i, word in enumerate(ours):
        now: list[tuple[int, int]] = []
        for shift in range(2 * band + 1):
            at = i + shift - band
            best = before[shift]  # both step on without a match
            if shift < 2 * band:
                best = max(best, before[shift + 1])  # this word of ours is missing
            if shift and now[-1] > best:
                best = now[-1]  # this word of theirs is extra
            if 0 <= at < len(theirs) and theirs[at] == word:
                best = max(best, (before[shift][0] + 1, -at - 1))
            now.append(best)
        before = now
    matches, used = max(before)
    return matches, -used


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    least: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per notice found: ``doc_id, license, coverage, matched_words, start, end``.

    ``coverage`` is the share of the template's words found in order, at least ``least``;
    ``start`` and ``end`` count characters of the text. Whole texts are read. Null and empty
    texts and an empty table hold no notice, repeated rows repeat theirs, and other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenseIndex(templates))
    names = [column.split()[0] for column in FOUND.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.int32()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = [
                (doc, *span)
                for doc, text in zip(ids, batch.column("text"))
                for span in shared.value.scan(text.as_py(), least)
            ]
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    rows = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")
    )
    return rows.mapInArrow(scan, FOUND)
