"""License notices in documents, by MinHash over overlapping windows.

Templates and texts are sets of five-word shingles, without case and punctuation. For templates
of c to 2c - 1 shingles, a text is cut into windows of 3c, one starting every c, so that some
window holds a whole notice and at least a third of its shingles are the template's. Each of
the 24 bands is one MinHash value; a window with similarity 1/3 agrees in at least one of them
with probability 1 - (2/3)**24, over 0.9999. Where a band agrees, the share of the template's
shingles around the window is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm import textarrays as ta

SHINGLE_WORDS = 5
BANDS = 24

# SPDX identifiers with the wording of common notices.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    *((name, f"This {thing} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {kind}General "
             f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at your "
             "option) any later version.")
      for name, thing, mark, kind, version in (
          ("GPL-2.0", "program", ";", "", "2"), ("LGPL-2.1", "library", ";", "Lesser ", "2.1"), ("LGPL-3.0", "program", ":", "Lesser ", "3"),
          ("AGPL-3.0", "program", ":", "Affero ", "3"))),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    *((f"CC-{name}-4.0", f"This work is licensed under a Creative Commons {words} 4.0 International License.")
      for name, words in (("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
    *((name, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
             "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
             "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
             f"the following disclaimer in the documentation and/or other materials provided with the distribution. {rest}")
      for name, rest in (("BSD-2-Clause", "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
                         ("BSD-3-Clause", "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse"))),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
_TURNS = np.random.default_rng(5).integers(1, 1 << 62, BANDS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class TemplateIndex:
    """Templates by size class c, with a table of their MinHash values for each band."""

    names: list[str]
    sets: list[np.ndarray]
    classes: dict[int, list[dict[int, list[int]]]]
    telling: list[list[np.ndarray]]  # shingles that a template has and a similar one of another license lacks

    @classmethod
    def of(cls, templates: tuple[tuple[str, str], ...]) -> "TemplateIndex":
        found = list(ta.shingles(ta.words(pa.array([t for _, t in templates]), ta.PUNCTUATION), SHINGLE_WORDS))
        classes: dict[int, list[dict[int, list[int]]]] = {}
        for k, grams in enumerate(found):
            size = 1 << (len(grams).bit_length() - 1)
            bands = classes.setdefault(size, [{} for _ in range(BANDS)])
            for table, turn in zip(bands, _TURNS):
                table.setdefault(int((grams * turn).min()), []).append(k)
        names = [name for name, _ in templates]
        telling = [[own[~np.isin(own, other)] for name, other in zip(names, found)
                    if name != names[k] and 0.5 <= np.isin(own, other).mean() < 1] for k, own in enumerate(found)]
        return cls(names, found, classes, telling)

    def candidates(self, grams: np.ndarray) -> set[tuple[int, int]]:
        """(template, first place of the window) where a band agrees."""
        found = set()
        for band, turn in enumerate(_TURNS):
            least, step = grams * turn, 1
            for size in range(max(self.classes).bit_length()):
                if size:
                    if len(least) % 2:
                        least = np.append(least, np.uint64(2**64 - 1))
                    least, step = np.minimum(least[::2], least[1::2]), 2 * step
                if step not in self.classes:
                    continue
                window = least.copy()
                for k in (1, 2):
                    np.minimum(window[:-k], least[k:], out=window[:-k])
                table = self.classes[step][band]
                values = np.fromiter(table, np.uint64, len(table))
                values.sort()
                near = values[np.searchsorted(values, window).clip(max=len(values) - 1)] == window
                for at in np.flatnonzero(near).tolist():
                    found.update((k, at * step) for k in table[int(window[at])])
        return found


def _notices(templates, least: float):
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("containment", pa.float64()), ("word", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex.of(templates)
        for chunk in ta.chunks(batches):
            w = ta.words(ta.column(chunk, "text"), ta.PUNCTUATION)
            grams = ta.runs(w.hashes(), SHINGLE_WORDS)
            matches = set()
            for k, at in index.candidates(grams) if len(grams) else ():
                own = index.sets[k]
                size = 1 << (len(own).bit_length() - 1)
                places = np.arange(max(0, at - size), min(len(grams), at + 4 * size))
                places = places[np.isin(grams[places], own)]
                text = np.searchsorted(w.bounds, places, "right") - 1
                whole = places + SHINGLE_WORDS <= w.bounds[text + 1]  # not across two texts
                for t in np.unique(text[whole]).tolist():
                    hits = places[whole & (text == t)]
                    n = len(np.unique(grams[hits]))
                    if n >= least * len(own) and all(np.isin(grams[hits], words).any() for words in index.telling[k]):
                        matches.add((t, n, n / len(own), int(hits[0]), int(hits[-1]), index.names[k]))
            # Where notices of several licenses match one place, the one with most shingles there holds.
            held: dict[int, list[tuple[int, int, str]]] = {}
            best: dict[tuple[int, str], tuple[float, int]] = {}
            for t, _, share, first, last, name in sorted(matches, key=lambda m: (m[0], -m[1], -m[2], m[3], m[5])):
                spans = held.setdefault(t, [])
                if any(a <= last and first <= b and name != other for a, b, other in spans):
                    continue
                spans.append((first, last, name))
                if (t, name) not in best or (share, -first) > (best[t, name][0], -best[t, name][1]):
                    best[t, name] = share, first
            keys = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [ta.column(chunk, "doc_id").take(pa.array([t for t, _ in keys], pa.int64())), pa.array([n for _, n in keys], pa.string()),
                 pa.array([best[k][0] for k in keys], pa.float64()),
                 pa.array([best[k][1] - int(w.bounds[k[0]]) for k in keys], pa.int64())], schema=schema)
    return run


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """License notices in `docs` (doc_id, text): doc_id, license, containment and word.

    A notice is reported when at least the share `least` of a template's five-word shingles
    stands together in a text; containment is that share and word the place of its first word,
    for the best match of each license in a text. Words that tell it from similar licenses must be
    there, and where several licenses match one place, the one with most shingles there is
    reported. `templates` has (name, wording) pairs, each
    of five words or more. Null and empty texts hold none; repeated rows report theirs each.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _notices(templates, least), "doc_id long, license string, containment double, word long")
