"""Licence scans: passages of a text compared with licence templates.

Text and templates are reduced to lower-case words without ASCII punctuation.  Windows over
the words, wherever they lie in a line, are compared with a template by the Dice coefficient
over their word bigrams.  Only windows that begin and end with a bigram of the template can
be best, and only those whose number of bigrams allows the wanted coefficient are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.llm.text import mix, slices, words

def _gnu(name: str, short: str, version: str, work: str = "program") -> tuple[str, ...]:
    """Notices of one version of a GNU licence."""
    terms = (f"This {work} is free software: you can redistribute it and/or modify it under the terms of [the GNU {name} "
             "Public License] as published by the Free Software Foundation")
    full = version if "." in version else f"{version}.0"
    return (
        f"This work is licensed under [the GNU {name} Public License, version {version}].",
        f"{terms}, either [version {version} of] the License, or (at your option) any later version.",
        f"{terms}, [version {version} of] the License.",
        f"{terms}, [version {version}].",
        *(f"Licensed under [the GNU {name} Public License {number}]." for number in dict.fromkeys(
            (version, full, f"v{version}", f"v{full}", f"version {full}"))),
        *(f"Licensed under [the {form}]." for form in dict.fromkeys(
            f"{gnu}{short}{between}{number}" for gnu in ("", "GNU ") for between in ("v", " v", "-", " version ")
            for number in (version, full))),
        f"GNU {name.upper()} PUBLIC LICENSE [Version {version}, {_GNU_DATES[short, version]}] Copyright (C) Free Software "
        "Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but "
        "changing it is not allowed.")


_GNU_DATES = {
    ("GPL", "2"): "June 1991", ("GPL", "3"): "29 June 2007", ("LGPL", "2"): "June 1991",
    ("LGPL", "2.1"): "February 1999", ("LGPL", "3"): "29 June 2007", ("AGPL", "3"): "19 November 2007"}


def _creative_commons(code: str, name: str, version: str) -> tuple[str, ...]:
    """Notices of one version of a Creative Commons licence."""
    return (f"Licensed under [CC {code} {version}].",
            f"This work is licensed under a [Creative Commons {name} {version}] International License.",
            f"Licensed under the [Creative Commons {name} {version}] License.")


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.")

#: Notices and short licence texts by SPDX identifier.  A passage must hold what stands in
#: brackets, so that a notice never counts for another licence or version.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under [the MIT License].",
        "Licensed under [the MIT License].",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software."),
    "Apache-2.0": (
        "Licensed under the [Apache License, Version 2.0].",
        "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the [Apache License 2.0].",
        "Licensed under the [Apache 2.0] license."),
    "GPL-3.0": _gnu("General", "GPL", "3"),
    "GPL-2.0": _gnu("General", "GPL", "2"),
    "LGPL-3.0": _gnu("Lesser General", "LGPL", "3", "library"),
    "LGPL-2.1": _gnu("Lesser General", "LGPL", "2.1", "library"),
    "LGPL-2.0": _gnu("Library General", "LGPL", "2", "library"),
    "AGPL-3.0": _gnu("Affero General", "AGPL", "3"),
    "BSD-3-Clause": (
        _BSD + " Neither [the name of] the copyright holder nor the names of its contributors may be used to [endorse or "
        "promote] products derived from this software without specific prior written permission.",
        "Licensed under the [BSD 3-Clause] License.",
        "Licensed under the [3-Clause BSD] License."),
    "BSD-2-Clause": (
        _BSD, "Licensed under the [BSD 2-Clause] License.", "Licensed under the [2-Clause BSD] License."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the [Mozilla Public License 2.0].",
        "Licensed under the [Mozilla Public License, version 2.0].",
        "Licensed under the [MPL 2.0]."),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the [Eclipse Public License 2.0] "
        "which is available at https://www.eclipse.org/legal/epl-2.0",
        "Licensed under the [Eclipse Public License 2.0].",
        "Licensed under the [Eclipse Public License, version 2.0]."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under [the ISC License]."),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is [hereby "
        "granted. THE SOFTWARE IS PROVIDED] \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE",),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
        "Licensed under [the zlib License]."),
    "BSL-1.0": (
        "Distributed under the [Boost Software License, Version 1.0].",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
        "Released under [the Unlicense]."),
    "CC0-1.0": (
        "To the extent possible under law, the author has [waived all copyright] and related or neighboring rights to this "
        "work.",
        "To the extent possible under law, the author(s) have [dedicated all copyright] and related and neighboring rights "
        "to this software to the public domain worldwide.",
        "Licensed under [CC0 1.0].",
        "Released under [CC0]."),
    **{f"CC-{code}-{version}": _creative_commons(code, name, version) for version in ("4.0", "3.0") for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32
_PLAIN[65:91] += 32
#: Wider than any window: keeps windows from reaching across documents.
_APART = 1 << 20


class Bigrams(NamedTuple):
    """Bigrams of a slice in text order: hash, document, number of the first word among all
    words of the slice, and where all words start."""

    hashes: np.ndarray
    doc: np.ndarray
    word: np.ndarray
    starts: np.ndarray


class Template(NamedTuple):
    """Distinct bigrams of a template, how often each occurs and which a passage must hold."""

    name: str
    grams: np.ndarray
    counts: np.ndarray
    needed: np.ndarray


def _bigrams(data: np.ndarray, offsets: np.ndarray) -> Bigrams:
    found = words(_PLAIN[data], offsets)
    pairs = mix(found.hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + found.hashes[1:])
    word = np.flatnonzero(found.doc[1:] == found.doc[:-1])
    return Bigrams(pairs[word], found.doc[word], word, found.starts)


def _template(name: str, body: str) -> Template:
    def hashes(text: str) -> np.ndarray:
        raw = np.frombuffer(text.encode(), np.uint8)
        return _bigrams(raw, np.array([0, len(raw)])).hashes

    grams, counts = np.unique(hashes(body), return_counts=True)
    needed = [hashes(part) for part in re.findall(r"\[(.*?)\]", body)]
    return Template(name, grams, counts, np.isin(grams, np.concatenate(needed)) if needed else np.zeros(len(grams), bool))


def _earlier(kind: np.ndarray, place: np.ndarray, back: np.ndarray) -> np.ndarray:
    """For each entry the place of the one of its kind that comes ``back`` entries of that
    kind before it, or -1."""
    order = np.argsort(kind, kind="stable")
    at = np.arange(len(kind)) - back[order]
    same = (at >= 0) & (kind[order][at] == kind[order])
    out = np.empty(len(kind), np.int64)
    out[order] = np.where(same, place[order][at], -1)
    return out


def _windows(hashes: np.ndarray, place: np.ndarray, template: Template, least: float
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First and last bigram, agreement and Dice coefficient of the best window from each
    bigram on that reaches ``least``.  Agreement is the number of shared bigrams less those
    that only one side has."""
    kind = np.minimum(np.searchsorted(template.grams, hashes), len(template.grams) - 1)
    hits = np.flatnonzero(template.grams[kind] == hashes)
    kind, place, size = kind[hits], place[hits], int(template.counts.sum())
    if len(np.unique(kind[template.needed[kind]])) < template.needed.sum():
        return
    reach = np.searchsorted(place, place + int(size * (2 - least) / least + 1e-9)) - np.arange(len(place))
    starts = np.flatnonzero(reach >= size * least / (2 - least) - 1e-9)
    if not len(starts):
        return
    surplus = _earlier(kind, place, template.counts[kind])
    before = np.where(template.needed[kind], _earlier(kind, place, np.ones(len(kind), np.int64)), _APART << 32)
    steps = np.arange(reach[starts].max())
    rows = max(1, (1 << 18) // len(steps))
    for a in range(0, len(starts), rows):
        start = starts[a:a + rows]
        at = np.minimum(start[:, None] + steps, len(place) - 1)
        inside, begin = steps < reach[start][:, None], place[start][:, None]
        shared = np.cumsum(inside & (surplus[at] < begin), 1)
        whole = np.cumsum(inside & (before[at] < begin), 1) == template.needed.sum()
        both = place[at] - begin + 1 + size
        fits = inside & whole & (2 * shared >= (least - 1e-9) * both)
        agreement = np.where(fits, 3 * shared - both, -1)
        best = agreement.argmax(1)
        each = np.flatnonzero(fits.any(1))
        best = best[each]
        yield (hits[start[each]], hits[start[each] + best], agreement[each, best],
               2 * shared[each, best] / both[each, best])


def _passages(found: Bigrams, known: list[Template], least: float) -> Iterator[tuple[int, int, int, str, float]]:
    """Document, first and last word, licence and Dice coefficient of passages that don't
    overlap.  The best passages are taken first; then the words beside them are compared again."""
    hashes, doc, word = found.hashes, found.doc, found.word
    cuts = np.zeros(len(found.starts) + 1, np.int64)
    while len(hashes):
        place = word + (doc + np.cumsum(cuts)[word]) * _APART
        ranked = sorted((-score, first, number, last, dice) for number, template in enumerate(known)
                        for window in _windows(hashes, place, template, least)
                        for first, last, score, dice in zip(*(part.tolist() for part in window)))
        met, taken = np.zeros(len(found.starts), bool), np.zeros(len(found.starts), bool)
        for _, first, number, last, dice in ranked:
            a, b = int(word[first]), int(word[last]) + 2
            if not met[a:b].any():
                yield int(doc[first]), a, b - 1, known[number].name, dice
                taken[a:b] = True
                cuts[b] += 1
            met[a:b] = True
        again = np.isin(doc, doc[[r[1] for r in ranked]]) & ~taken[word] & ~taken[word + 1] if ranked else []
        hashes, doc, word = (part[again] for part in (hashes, doc, word)) if ranked else ([], [], [])


def licence_passages(text: Column, least: float = 0.8, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> Column:
    """All passages of the whole text that match a licence: array<struct<licence, dice,
    first_line, last_line>> in text order, with lines numbered from 0.

    A passage's Dice coefficient with a template is ``least`` or more.  Passages don't
    overlap: the one that agrees in more words stays, of equal ones the earliest, then the
    first template.
    """
    known = [_template(name, body) for name, texts in templates.items() for body in texts]
    wanted = np.unique(np.concatenate([t.grams for t in known]))
    kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()),
                               ("first_line", pa.int32()), ("last_line", pa.int32())]))

    @F.arrow_udf("array<struct<licence: string, dice: double, first_line: int, last_line: int>>")
    def run(column: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for first, _, data, offsets in slices(column):
            found = _bigrams(data, offsets)
            at = np.minimum(np.searchsorted(wanted, found.hashes), len(wanted) - 1)
            match = wanted[at] == found.hashes
            breaks = np.flatnonzero(data == 10)
            line = lambda row, word: int(np.searchsorted(breaks, found.starts[word])
                                         - np.searchsorted(breaks, offsets[row]))
            some = Bigrams(found.hashes[match], found.doc[match], found.word[match], found.starts)
            for row, a, b, name, dice in sorted(_passages(some, known, least)):
                out[first + row].append({"licence": name, "dice": dice, "first_line": line(row, a),
                                         "last_line": line(row, b)})
        return pa.array(out, kind)
    return run(text)
