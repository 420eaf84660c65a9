"""Licence scan: passages of documents compared with licence templates by the Dice coefficient of word bigrams.

Texts are compared in normal form: letters and digits only, in lower case, so wrapping, quoting and comment signs do not
matter. A passage may start and end at any word. A template is looked for only in texts that hold enough of its bigrams
for some passage to reach the threshold, and there only from words where a best passage can start.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICE = 0.8

#: Notices that authors of licences ask for, and main parts of short licences, by SPDX identifier.
_NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}

#: What notices call each licence.
_NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("the MIT License", "MIT"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"),
    **{
        f"{short}-{number}": (f"the GNU {name} General Public License, version {number}", f"the GNU {name} General Public License v{number}", f"the GNU {short} version {number}", f"the GNU {short} v{number}", f"the {short}v{number} license", f"{short}-{number}", *((f"the {short} version {major}", f"the GNU {name} General Public License version {major}", f"the GNU {name} General Public License v{major}", f"the GNU {short} v{major}", f"the {short}v{major} license") if number.endswith(".0") else ()))
        for short, name, number in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Library", "2.0"), ("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "3.0"), ("AGPL", "Affero", "3.0"))
        for major in (number[0],)
    },
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"),
    "ISC": ("the ISC License", "ISC"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "BSD-3-Clause"),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication", "Creative Commons Zero v1.0 Universal"),
    **{
        f"CC-{short}-4.0": (f"CC {short} 4.0", f"CC-{short}-4.0", f"a Creative Commons {name} 4.0 International License", f"the Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0")
        for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
    },
}


#: The start of the notice in each file of a program under a GNU licence.
_GNU = "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General Public License as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version."
_GNU_ONLY = "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} General Public License version {number} as published by the Free Software Foundation."


def _templates() -> dict[str, tuple[str, ...]]:
    """Notices, their usual wordings with every name, and the complete texts in ``license_texts``."""
    found = {name: list(texts) for name, texts in _NOTICES.items()}
    for name, calls in _NAMES.items():
        for call in calls:
            found.setdefault(name, []).append(f"Licensed under {call}")
        found[name].append(f"SPDX-License-Identifier: {name}")
    for short, name, work in (("GPL", "", "program"), ("LGPL", "Lesser", "library"), ("LGPL", "Library", "library"), ("AGPL", "Affero", "program")):
        for licence in (x for x in _NAMES if x.startswith(f"{short}-") and (name == "Library") == (x == "LGPL-2.0")):
            number = licence.partition("-")[2].removesuffix(".0")
            found[licence] += [form.format(work=work, name=name, number=number) for form in (_GNU, _GNU_ONLY)]
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found.setdefault(path.stem, []).append(path.read_text(encoding="utf-8"))
    return {name: tuple(dict.fromkeys(texts)) for name, texts in found.items()}


#: Notices and complete licences by SPDX identifier.
TEMPLATES = _templates()

#: In a template of at most this many words, every word with a digit must be in the passage: versions differ by nothing else.
NOTICE_WORDS = 60
#: In a template of at most this many words, the same holds for all words but these, which are in notices of any licence.
SHORT_WORDS = 20
_PLAIN = frozenset("a an and by general gnu identifier in international into is licence license licensed of public released software spdx terms the this to under universal version work".split())

_WORD = re.compile(r"[^\W_]+")
_RESULT = "id long, license string, dice double, start int, length int"


def _words(text: str) -> list[str]:
    """The words in lower case, one for each match of ``_WORD``."""
    found = _WORD.findall(text)
    return "\n".join(found).lower().split("\n") if found else []


class TemplateIndex:
    """Templates as columns of a table that says how often each has each bigram."""

    def __init__(self, templates: Mapping[str, Iterable[str]], dice: float) -> None:
        self.dice = dice
        texts = [(name, words) for name, bodies in templates.items() for words in map(_words, bodies) if len(words) > 1]
        self.names = [name for name, _ in texts]
        self.needed = [
            {w for w in words if (len(words) <= NOTICE_WORDS and any(c.isdigit() for c in w)) or (len(words) <= SHORT_WORDS and w not in _PLAIN)}
            for _, words in texts
        ]
        self.words = {word: k for k, word in enumerate(sorted({w for _, words in texts for w in words}))}
        coded = [Counter(self._pairs(words).tolist()) for _, words in texts]
        self.pairs = np.array(sorted({pair for grams in coded for pair in grams}), np.int64)
        #: The last row is that of bigrams which no template has.
        self.counts = np.zeros((len(self.pairs) + 1, len(texts)), np.int32)
        for k, grams in enumerate(coded):
            self.counts[np.searchsorted(self.pairs, list(grams)), k] = list(grams.values())
        self.sizes = self.counts.sum(axis=0)

    def _pairs(self, words: list[str]) -> np.ndarray:
        """A number for each bigram, -1 if one of its words is in no template."""
        codes = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        return np.where((codes[:-1] >= 0) & (codes[1:] >= 0), codes[:-1] * len(self.words) + codes[1:], -1)

    def find(self, text: str) -> list[tuple[int, int, str, float]]:
        """Start, end, licence and coefficient of each passage that reaches the threshold.

        Of passages that overlap, the one stays that has most bigrams in common beyond what the threshold asks for.
        """
        words = _words(text)
        if len(words) < 2 or not len(self.pairs):
            return []
        pairs = self._pairs(words)
        rows = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        rows[self.pairs[rows] != pairs] = len(self.pairs)
        present = np.unique(rows)
        # A passage has at least as many bigrams as it shares, so it must share this part of the template's.
        enough = self.counts[present].sum(axis=0) >= self.sizes * self.dice / (2 - self.dice) - 1e-9
        found = [(*span, k) for k in np.flatnonzero(enough) for span in self._spans(rows, k) if self.needed[k] <= set(words[span[1] : span[2] + 1])]
        if not found:
            return []
        places = [m.span() for m in _WORD.finditer(text)]
        taken, kept = np.zeros(len(words), bool), []
        for _, first, last, value, k in sorted(found, key=lambda x: (-x[0], self.names[x[4]], x[1])):
            if not taken[first : last + 1].any():
                taken[first : last + 1] = True
                kept.append((places[first][0], places[last][1], self.names[k], value))
        return sorted(kept)

    def _spans(self, rows: np.ndarray, k: int) -> Iterator[tuple[float, int, int, float]]:
        """From each word where a best passage can start: its score, first and last word, and coefficient.

        The coefficient reaches the threshold when the shared bigrams, less half the threshold for each bigram of the
        passage, come to half the threshold for each one of the template. That sum is what a best passage has most of.
        """
        half, size = self.dice / 2, int(self.sizes[k])
        least, longest = half * size - 1e-9, int(size * (2 - self.dice) / self.dice) + 1
        times = self.counts[rows, k]
        hit = times > 0
        sums = np.append(0, np.cumsum(hit - half))
        able = hit & (np.maximum.accumulate(sums[:0:-1])[::-1] - sums[:-1] >= least)
        if not able.any():
            return
        # A bigram counts as often as the template has it: not if that many of the same are between it and the start.
        order = np.argsort(rows, kind="stable")
        rank = np.arange(len(rows))
        back = rank - times[order]
        same = (back >= 0) & (rows[order[back]] == rows[order]) & hit[order]
        before, after = np.full(len(rows), -1), np.full(len(rows), 2 * len(rows) + longest)
        before[order[same]] = order[back[same]]
        after[order[back[same]]] = order[same]
        # With a counting bigram just before it, a passage would be better for starting there.
        spare = ~hit | (after - rank < longest)
        for first in np.flatnonzero(able & np.append(True, spare[:-1])):
            part = slice(first, first + longest)
            score = np.cumsum((hit[part] & (before[part] < first)) - half)
            last = int(score.argmax())
            if score[last] >= least:
                shared = score[last] + half * (last + 1)
                yield score[last] - half * size, int(first), int(first) + last + 1, round(2 * shared / (size + last + 1), 12)


def license_passages(docs: DataFrame, id_col: str = "doc_id", text: Column | str = "text", templates: Mapping[str, Iterable[str]] = TEMPLATES, dice: float = DICE) -> DataFrame:
    """Every passage that matches a licence: the id, ``license``, ``dice``, and its ``start`` and ``length`` in characters.

    Passages do not overlap. Null, empty and wordless texts give no rows. Nothing is shuffled.
    """
    index = TemplateIndex(templates, dice)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                for start, end, name, value in index.find(body.as_py()):
                    rows.append({"id": key, "license": name, "dice": value, "start": start, "length": end - start})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("id", pa.int64()), ("license", pa.string()), ("dice", pa.float64()), ("start", pa.int32()), ("length", pa.int32())]))

    text = F.col(text) if isinstance(text, str) else text
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).where("text is not null").mapInArrow(run, _RESULT).withColumnRenamed("id", id_col)
