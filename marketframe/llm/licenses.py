"""Where documents quote licence texts, how much of them, and from which place to which.

Fingerprints of word shingles list the templates in an inverted index: all word
pairs of short templates, and longer shingles thinned by winnowing of the others. A document's shingles look up templates and the diagonal on which
they would match; each candidate is then aligned word by word inside a band around
that diagonal.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm import textarrays as ta
from marketframe.llm.staging import narrow

#: Wording of common licence notices and main clauses by SPDX identifier, and of rights reservations.
NOTICES = {
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "AGPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    "Artistic-2.0": "Licensed under the Artistic License 2.0",
    "BSD-3-Clause-endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "BSD-conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSD-style": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-NC-4.0-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-NC-ND-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "CC0-1.0-name": "This work is dedicated to the public domain under CC0 1.0 Universal",
    "EPL-1.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "EUPL-1.2": "Licensed under the European Union Public Licence, version 1.2",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-2.0-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License",
    "GPL-2.0-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-3.0-only": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3 of the License",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "LGPL-2.0-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "LGPL-2.1-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "LGPL-3.0-or-later": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "MIT": "Released under the MIT License",
    "MIT-permission": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "MPL-1.1": 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License',
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0",
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1",
    "rights-reserved": "All rights reserved",
    "rights-reserved-reproduction": "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means without the prior written permission of the publisher",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    "WTFPL": "Do What The Fuck You Want To Public License",
    "Zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
}
SHINGLE, WINDOW, BAND = 3, 4, 6
#: Templates under so many words are listed by every pair of words, since one changed word can break all their longer runs.
SHORT = 15
#: Everything in ASCII but letters and digits separates words.
_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_STARTS = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _words(data: np.ndarray, offsets: np.ndarray) -> ta.Words:
    start, end = ta.runs(data, offsets, _GAP)
    doc = np.searchsorted(offsets, start, "right") - 1
    return ta.Words(doc, start, end, ta.hash_runs(data, start, end, ta.LOWER), np.bincount(doc, minlength=len(offsets) - 1))


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the smallest hash of every window, each once; of all if there are fewer than one window."""
    if len(hashes) <= window:
        return np.arange(len(hashes))
    spans = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(spans.argmin(axis=1) + np.arange(len(spans)))


@dataclass
class TemplateIndex:
    """Template words, and their fingerprints in order with the template and place of each."""

    names: list[str]
    words: list[np.ndarray]
    prints: np.ndarray
    template: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, templates: dict[str, str]) -> TemplateIndex:
        names, words, prints, template, place = [], [], [], [], []
        for name, text in templates.items():
            w = _words(*ta.buffers(pa.array([text])))
            short = len(w.hash) < SHORT
            h, _ = ta.windows(w, 2 if short else SHINGLE)
            if len(w.hash) >= SHINGLE:
                at = np.arange(len(h)) if short else winnow(h)
                template += [len(names)] * len(at)
                place += at.tolist()
                prints.append(h[at])
                names.append(name)
                words.append(w.hash)
        all_prints = np.concatenate([*prints, np.zeros(0, np.uint64)])
        order = np.argsort(all_prints, kind="stable")
        return cls(names, words, all_prints[order], np.array(template, np.int64)[order], np.array(place, np.int64)[order])


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most template words found in order in the text near diagonal ``shift``: their number, first and last place (-1 if none).

    Among alignments with equally many words, the one that spans the fewest text words wins, then the earliest.
    """
    width = 2 * band + 1
    none = (0, 0, 0, -1)  # words matched, words spanned and first place (both negative, for comparison), last place
    row = [none] * width
    for i, word in enumerate(template):
        new, left = [], none
        for b in range(width):
            j = i + shift - band + b
            best = max(left, row[b + 1] if b + 1 < width else none)
            if 0 <= j < len(text) and text[j] == word:
                n, _, first, _ = row[b]
                first = first if n else -j
                best = max(best, (n + 1, -first - j, first, j))
            new.append(best)
            left = best
        row = new
    n, _, first, last = max(row)
    return n, -first if n else -1, last


def _scan(index: TemplateIndex, data: np.ndarray, offsets: np.ndarray, least: float) -> list[tuple[int, int, int, int, int, bool]]:
    """Text, template, matched words, first and last byte (in the batch) of each match, and whether it is the best there."""
    w = _words(data, offsets)
    h, first = map(np.concatenate, zip(ta.windows(w, 2), ta.windows(w, SHINGLE), strict=True))
    low, high = np.searchsorted(index.prints, h), np.searchsorted(index.prints, h, "right")
    hit = np.flatnonzero(high > low)
    entry = np.concatenate([*[np.arange(a, b) for a, b in zip(low[hit], high[hit], strict=True)], np.zeros(0, np.int64)]).astype(np.int64)
    at = np.repeat(first[hit], (high - low)[hit])
    begins, found, reached, tried = w.first, [], {}, None
    order = np.lexsort((at - index.place[entry], index.template[entry], w.doc[at]))
    for e, a in zip(entry[order].tolist(), at[order].tolist(), strict=True):
        doc, t = int(w.doc[a]), int(index.template[e])
        start = int(begins[doc])
        shift = a - start - int(index.place[e])
        if reached.get((doc, t), -1) >= a - start or tried == (doc, t, shift):
            continue
        tried = doc, t, shift
        words = index.words[t]
        base = max(0, shift - BAND, reached.get((doc, t), -1) + 1)
        n, head, tail = align(words, w.hash[start + base:start + min(int(w.per_doc[doc]), shift + len(words) + BAND)], shift - base)
        if n >= least * len(words):
            found.append((doc, t, n, start + base + head, start + base + tail))
            reached[doc, t] = base + tail
    best = _best([(a, b, n / len(index.words[t]), n) for _, t, n, a, b in found])
    return [(doc, t, n, int(w.start[a]), int(w.end[b]), mark) for (doc, t, n, a, b), mark in zip(found, best, strict=True)]


def _best(spans: list[tuple[int, int, float, int]]) -> list[bool]:
    """Which spans (first and last word, coverage, matched words) overlap no marked one of higher coverage, or of as high and more words."""
    marks, first, last = [False] * len(spans), [], []
    for i in sorted(range(len(spans)), key=lambda i: (-spans[i][2], -spans[i][3], i)):
        a, b = spans[i][:2]
        at = bisect_right(first, b)
        if not at or last[at - 1] < a:
            first.insert(at, a)
            last.insert(at, b)
            marks[i] = True
    return marks


def license_spans(docs: DataFrame, templates: dict[str, str] = NOTICES, least: float = 0.8) -> DataFrame:
    """``doc_id, license, coverage, start, end, best``: each place where a text holds ``least`` of a template's words in order.

    Words are letters and digits in lower case. ``start`` and ``end`` (exclusive)
    are code points of the whole text. Matches of one template do not overlap; those
    of different templates can, and ``best`` marks the one of highest coverage, then
    most words, among those. A match shares two words in a row with a template under
    :data:`SHORT` words, and a fingerprint with a longer one. Templates under three words are not looked for. Null
    and empty texts match nothing; repeated rows are reported each.
    """
    index = TemplateIndex.of(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text", 1 << 22):
                data, offsets = ta.buffers(part.column("text"))
                found = _scan(index, data, offsets, least)
                if found:
                    doc, t, n, start, end, best = map(np.array, zip(*found, strict=True))
                    points = np.concatenate(([0], np.cumsum(_STARTS[data])))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(doc)), pa.array([index.names[i] for i in t]), pa.array(n / np.array([len(index.words[i]) for i in t])), pa.array(points[start] - points[offsets[doc]]), pa.array(points[end] - points[offsets[doc]]), pa.array(best)],
                        ["doc_id", "license", "coverage", "start", "end", "best"])

    docs = narrow(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    return docs.mapInArrow(scan, "doc_id long, license string, coverage double, start long, end long, best boolean")
