"""License notices in texts, found by patience alignment with known templates."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketlens.llm.words import hash_words, slices

# Notices as they stand in texts and file headers.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files,"
    " to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
# More notices of the same licenses and of their neighbours.
NOTICES = [
    *[(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short in _CC],
    *[(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for short, name in _CC.items()],
    *[(name, f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, (kind, version) in _GNU.items()],
    ("BSD", "Released under the BSD License."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("ISC", "Released under the ISC License."),
]
# Standard headers of source files.
HEADERS = [
    *[
        (name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
         f" as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
        for name, (kind, version) in _GNU.items()
    ],
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
     " You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
]
# Full texts, in files named by license. Those without a title of their own begin at their first sentence.
TEXTS = Path(__file__).parent / "license_texts"
# The full texts of the GNU family name one another; their titles differ.
_DATED = {"GPL-2.0": ["Version 2, June 1991"], "GPL-3.0": ["General Public License Version 3, 29 June 2007"]}
# Words that tell a license from its neighbours. Those that a template has must stand in the text as well, side by side.
IDENTIFYING = {
    "Apache-2.0": ["Apache License", "Version 2.0"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License", "2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause", "Neither the name"],
    "ISC": ["ISC License"],
    **{f"CC-{short}-4.0": [f"CC {short} 4.0", f"{name} 4.0"] for short, name in _CC.items()},
    **{name: [f"GNU {kind} Public License", f"version {version}", *_DATED.get(name, [])] for name, (kind, version) in _GNU.items()},
}
MIN_COVERAGE = 0.8
_PUNCTUATION = bytes.maketrans(b".,;:()\"'", b"        ")


def _longest_rise(places: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, place in enumerate(places):
        k = bisect_left(tops, place)
        before.append(piles[k - 1] if k else -1)
        if k == len(tops):
            tops.append(place)
            piles.append(i)
        else:
            tops[k], piles[k] = place, i
    chain, i = [], piles[-1] if piles else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: list[int], template: list[int]) -> list[tuple[int, int]]:
    """Matched (text place, template place) pairs in rising order.

    Anchors are words that occur once on both sides; the longest rising chain of them is kept and
    the gaps are aligned the same way. A gap without anchors matches equal words at its two ends.
    """
    matched: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(text[a:b], a) if ours[w] == 1}
        both = [(place[w], j) for j, w in enumerate(template[c:d], c) if theirs[w] == 1 and w in place]
        last_a, last_c = a, c
        for k in _longest_rise([i for i, _ in both]):
            i, j = both[k]
            matched.append((i, j))
            gaps.append((last_a, i, last_c, j))
            last_a, last_c = i + 1, j + 1
        if last_a > a:
            gaps.append((last_a, b, last_c, d))
    return sorted(matched)


def _windows(places: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Stretches of text whose template words lie close together, with a margin around them."""
    for run in np.split(places, np.flatnonzero(np.diff(places) > length) + 1):
        if len(run):
            yield int(run[0]), int(run[-1]) + 1


def _all_templates() -> list[tuple[str, str]]:
    texts = [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    return [*TEMPLATES.items(), *NOTICES, *HEADERS, *texts]


def _hashes(text: str) -> np.ndarray:
    raw = np.frombuffer(text.encode().translate(_PUNCTUATION), dtype=np.uint8)
    return hash_words(raw, np.array([0, len(raw)])).hashes


def _places(words: np.ndarray, phrase: np.ndarray) -> list[int]:
    """Where ``phrase`` stands in ``words``."""
    return [i for i in range(len(words) - len(phrase) + 1) if (words[i : i + len(phrase)] == phrase).all()]


def _outermost(found: list[tuple[int, str, float, int, int]]) -> list[tuple[str, float, int, int]]:
    """Of notices that lie mostly in one another, the one with the most aligned words."""
    kept: list[tuple[str, float, int, int]] = []
    for _, name, coverage, first, n in sorted(found, key=lambda x: (-x[0], -x[2], x[3])):
        if all(2 * (min(first + n, f + m) - max(first, f)) <= min(n, m) for _, _, f, m in kept):
            kept.append((name, coverage, first, n))
    return kept


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Every place where a whole text holds a license notice.

    Reads ``doc_id`` and ``text``. Compares words without case and common punctuation; the words that
    identify a license must all be there. Returns ``doc_id``, ``license``, ``coverage`` (aligned share
    of the template's words), ``first_word`` and ``n_words`` (where in the text's words the aligned
    stretch lies). Null and empty texts, and texts without a notice, give no row; a notice that stands
    twice gives two, and one that is part of a longer notice gives none of its own.
    """
    listed = []
    for name, text in templates.items() if templates else _all_templates():
        template = _hashes(text)
        # For each identifying phrase: its length and its places in the template.
        phrases = [(len(phrase), _places(template, phrase)) for phrase in map(_hashes, IDENTIFYING.get(name, []))]
        listed.append((name, template, [x for x in phrases if x[1]]))
    known = np.unique(np.concatenate([template for _, template, _ in listed]))
    members = [np.append(np.isin(known, template), False) for _, template, _ in listed]

    def identified(matched: list[tuple[int, int]], phrases: list[tuple[int, list[int]]]) -> bool:
        at = {j: i for i, j in matched}
        return all(any(c in at and all(at.get(c + k) == at[c] + k for k in range(n)) for c in places) for n, places in phrases)

    def notices(words: np.ndarray, template: np.ndarray, phrases: list[tuple[int, list[int]]]) -> Iterator[tuple[int, float, int, int]]:
        hits = np.isin(words, template)
        least = min_coverage * len(template)
        spans = list(_windows(np.flatnonzero(hits), len(template)))
        while spans:
            low, high = spans.pop()
            if hits[low:high].sum() < least:
                continue
            # The stretch of template length with most of its words holds a notice, if there is one.
            inside = np.cumsum(np.append(0, hits[low:high]))
            reach = min(len(template), high - low)
            at = low + int(np.argmax(inside[reach:] - inside[:-reach]))
            a, b = max(low, at - len(template) // 4), min(high, at + reach + len(template) // 4)
            matched = align(words[a:b].tolist(), template.tolist())
            if len(matched) >= least and identified([(a + i, j) for i, j in matched], phrases):
                first, last = a + matched[0][0], a + matched[-1][0]
                yield len(matched), len(matched) / len(template), first, last - first + 1
                spans += [(low, first), (last + 1, high)]
            else:
                spans += [(low, at), (at + 1 + len(template) // 64, high)]

    table = np.frombuffer(bytes(range(256)).translate(_PUNCTUATION), dtype=np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, bounds in slices(batch.column(1)):
                words = hash_words(table[data], bounds)
                spot = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                spot[known[spot] != words.hashes] = len(known)
                found: dict[int, list[tuple[int, str, float, int, int]]] = {}
                for (name, template, phrases), member in zip(listed, members, strict=True):
                    # Only texts with a stretch dense in the template's words can hold the notice.
                    inside = np.cumsum(np.append(0, member[spot]))
                    reach = min(len(template) + len(template) // 4 * 2, len(spot))
                    dense = np.flatnonzero(inside[reach:] - inside[: len(inside) - reach] >= min_coverage * len(template))
                    begun = np.bincount(np.searchsorted(words.first, dense, side="right") - 1, minlength=to - at + 1)
                    ended = np.bincount(np.searchsorted(words.first, dense + reach - 1, side="right"), minlength=to - at + 1)
                    for i in np.flatnonzero(np.cumsum(begun[: to - at + 1] - ended[: to - at + 1])[: to - at] > 0).tolist():
                        own = words.hashes[words.first[i] : words.first[i + 1]]
                        for matches, coverage, first, n in notices(own, template, phrases):
                            found.setdefault(i, []).append((matches, name, coverage, first, n))
                rows = [(batch.column(0)[at + i].as_py(), *notice) for i, each in found.items() for notice in _outermost(each)]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()), strict=True)],
                    names=["doc_id", "license", "coverage", "first_word", "n_words"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, license string, coverage double, first_word bigint, n_words bigint")
