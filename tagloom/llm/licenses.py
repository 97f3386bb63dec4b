"""License notices in texts, found by winnowed fingerprints and aligned word by word.

The templates' fingerprints form an inverted index. Fingerprints that a text
shares with it name candidate templates and places; there the template is
aligned with the text within a narrow band, which tells how much of it is
present and where, edits included.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.columns import add_columns, texts
from tagloom.llm.words import normalized_words
from tagloom.session import configure

#: Words of a fingerprint, and neighbouring fingerprints of which the least is kept.
#: Any common run of ``GRAM + KEPT_OF - 1`` words shares a kept fingerprint.
GRAM = 3
KEPT_OF = 2
#: Words by which an alignment may shift against the diagonal.
BAND = 8
MIN_COVERAGE = 0.8

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_CLAUSES = (
    f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials"
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction'
)
_MIT_RIGHTS = (
    f"{_MIT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is"
)


def _gnu(name: str, version: str) -> list[str]:
    """Notices of a GNU license, and the heading of its text."""
    return [
        f"{{GNU {name}, version {version}}}",
        f"This work is licensed under the {{GNU {name}, version {version}}}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {name}}} "
        f"as published by the Free Software Foundation, either {{version {version} of the License}}, or (at your option) "
        "any later version.",
    ]


def _creative_commons() -> dict[str, list[str]]:
    """Notices of the six licenses in all versions, with short and with full names."""
    full = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    found = {}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = "-".join(full[k] for k in kind.split("-"))
            if version != "4.0":
                name = name.replace("NoDerivatives", "NoDerivs")
            found[f"CC-{kind}-{version}"] = [
                f"Licensed under {{CC {kind} {version}}}.",
                f"{{Creative Commons {name} {version}}}",
            ]
    return found


#: Notices by which works name their license, headings of long license texts and
#: the terms of short ones, with SPDX identifiers. Words in braces tell a license
#: from others: a text must have them as they are, with no other word between.
TEMPLATES = {
    "0BSD": [f"{_ISC} {{hereby granted. THE SOFTWARE IS PROVIDED}}"],
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "Apache-2.0": [
        "{Apache License, Version 2.0}",
        "Licensed under the {Apache License, Version 2.0}.",
        "Licensed under the {Apache License 2.0}.",
        'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": [f"{_BSD_CLAUSES} {{provided with the distribution. THIS SOFTWARE IS PROVIDED}}"],
    "BSD-3-Clause": [
        f"{_BSD_CLAUSES} provided with the distribution. 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to {endorse or promote products derived from} this software without specific prior "
        "written permission.",
    ],
    "CC0-1.0": ["{CC0 1.0 Universal}", "Licensed under {CC0 1.0}."],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "ISC": [
        "Released under the {ISC License}.",
        f"{_ISC} {{hereby granted, provided that}} the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    # The first sentence alone doesn't tell how many clauses follow.
    "LicenseRef-BSD": [_BSD],
    "MIT": [
        "Released under the {MIT License}.",
        "Licensed under the {MIT License}.",
        _MIT,
        f"{_MIT_RIGHTS} furnished to do so, {{subject to the following conditions}}: The above copyright notice and this "
        "permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "MIT-0": [f"{_MIT_RIGHTS} {{furnished to do so. THE SOFTWARE IS PROVIDED}}"],
    "MPL-1.1": ["{Mozilla Public License Version 1.1}"],
    "MPL-2.0": [
        "{Mozilla Public License Version 2.0}",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    ],
    "Unlicense": ["This is free and unencumbered software {released into the public domain}."],
    **_creative_commons(),
}
for _name, _notices in TEMPLATES.items():
    _notices.append(f"{{SPDX-License-Identifier: {_name}}}")


def _gram_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every run of ``GRAM`` words."""
    if len(words) < GRAM:
        return np.empty(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    total = np.zeros(len(words) - GRAM + 1, dtype=np.uint64)
    for k in range(GRAM):
        total = (total ^ hashes[k : k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """Places of the least hash of every ``KEPT_OF`` neighbours; all if there are fewer."""
    if len(hashes) < KEPT_OF:
        return np.arange(len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, KEPT_OF)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


@dataclass
class TemplateIndex:
    #: License, words, and the runs of words that must occur as they are.
    templates: list[tuple[str, list[bytes], list[bytes]]]
    hashes: np.ndarray
    places: dict[int, list[tuple[int, int]]]


def _joined(words: list[bytes]) -> bytes:
    """Words with a space around each, so that runs of them can be searched for."""
    return b" %b " % b" ".join(words)


def build_index(templates: dict[str, list[str]]) -> TemplateIndex:
    """Inverted index from fingerprints to ``(template, word)``; notices need ``GRAM`` words or more."""
    split = [
        (name, normalized_words(t), [_joined(normalized_words(run)) for run in re.findall(r"\{(.*?)\}", t)])
        for name, notices in templates.items()
        for t in notices
    ]
    places = defaultdict(list)
    for number, (_, words, _) in enumerate(split):
        hashes = _gram_hashes(words)
        for at in winnowed(hashes).tolist():
            places[int(hashes[at])].append((number, at))
    return TemplateIndex(split, np.array(sorted(places), dtype=np.uint64), dict(places))


def align(template: list[bytes], words: list[bytes], shift: int) -> tuple[int, int, int]:
    """Best banded alignment of ``template`` near ``words[shift:]``: matched words, first, end.

    A match adds 2, a word left out on either side takes 1, and the alignment
    may begin and end anywhere in the text.
    """
    best = {d: (0, 0, None, 0) for d in range(-BAND, BAND + 1)}
    top = (0, 0, None, 0)
    for row, word in enumerate(template):
        new = {}
        for d in range(-BAND, BAND + 1):
            at = shift + row + d
            options = [(0, 0, None, 0)]
            score, matched, first, _ = best[d]
            if 0 <= at < len(words) and words[at] == word:
                options.append((score + 2, matched + 1, at if first is None else first, at + 1))
            elif score > 1:  # both words differ
                options.append((score - 2, *best[d][1:]))
            if d < BAND and best[d + 1][0] > 0:  # the template's word is missing
                options.append((best[d + 1][0] - 1, *best[d + 1][1:]))
            if d > -BAND and new[d - 1][0] > 0:  # the text has a word more
                options.append((new[d - 1][0] - 1, *new[d - 1][1:]))
            new[d] = max(options, key=lambda o: o[0])
            top = max(top, new[d], key=lambda o: o[0])
        best = new
    _, matched, first, end = top
    return matched, first or 0, end


def find_notices(index: TemplateIndex, text: str | None, min_coverage: float = MIN_COVERAGE) -> list[dict]:
    """License, span of words and coverage of each notice in a text, the best of overlapping ones."""
    words = normalized_words(text)
    hashes = _gram_hashes(words)
    kept = winnowed(hashes)
    candidates = {
        (number, (int(at) - place) // BAND)
        for at in kept[np.isin(hashes[kept], index.hashes)]
        for number, place in index.places[int(hashes[at])]
    }
    found, whole = [], _joined(words) if candidates else b""
    for number, diagonal in candidates:
        name, template, runs = index.templates[number]
        if not all(run in whole for run in runs):
            continue
        matched, first, end = align(template, words, diagonal * BAND + BAND // 2)
        if matched >= min_coverage * len(template) and all(run in _joined(words[first:end]) for run in runs):
            found.append((matched, name, first, end, matched / len(template)))
    chosen: list[dict] = []
    for _, name, first, end, coverage in sorted(found, key=lambda f: (-f[0], -f[4], f[1], f[2])):
        if all(end <= c["first"] or first >= c["end"] for c in chosen):
            chosen.append({"license": name, "first": first, "end": end, "coverage": coverage})
    return sorted(chosen, key=lambda c: c["first"])


def scan_licenses(documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """``documents`` with ``notices``: license, words ``[first, end)`` and coverage of each, in order.

    A null text, or one without notices, has an empty list. Of notices that
    overlap, the one with most matched words stays. Equal rows give equal
    results; a column named ``notices`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(build_index(templates))

    def task():
        return lambda batch: [[find_notices(shared.value, t) for t in texts(batch)]]

    return add_columns(documents, "notices array<struct<license: string, first: int, end: int, coverage: double>>", task)


def document_licenses(spark: SparkSession, data: str) -> DataFrame:
    """License notices in every document."""
    configure(spark)
    found = scan_licenses(spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text"))
    licenses = F.array_sort(F.array_distinct("notices.license"))
    return found.select("doc_id", F.size("notices").cast("bigint").alias("n_notices"), licenses.alias("licenses"), "notices")
