"""Recognise licences by their sentences.

Each sentence of a text, its case, spacing and outer punctuation aside, is looked up among known licence
sentences.  The identifiers found next to each other form a sequence, and ordered rules say which sequence
stands for which licence: the first rule that fits at a place wins, and scanning goes on after it.  Lines are
tried as sentence ends and as mere wrapping; of overlapping matches the earlier and longer one counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sheetsmith.llm.sentences import split_sentences
from sheetsmith.llm.text_bytes import Texts, slices

#: Known sentences of licence texts and notices, by identifier.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.", "The MIT License", "MIT License",
                 "This project is licensed under the MIT License.", "The MIT License (MIT)"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                  "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                  "permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "apache-name": ["Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0",
                    "Licensed under the Apache License, Version 2.0 (the \"License\");",
                    "This project is licensed under the Apache License 2.0."],
    "apache-comply": ["you may not use this file except in compliance with the License.",
                      "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "apache-copy": ["You may obtain a copy of the License at"],
    "gpl3-name": ["This work is licensed under the GNU General Public License, version 3.", "GNU General Public License, version 3",
                  "Licensed under the GNU General Public License v3.0."],
    "gpl2-name": ["This work is licensed under the GNU General Public License, version 2.", "GNU General Public License, version 2",
                  "Licensed under the GNU General Public License v2.0."],
    "gpl-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                 "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "gpl2-free": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                  "following conditions are met:"],
    "bsd-name": ["Licensed under the BSD 3-Clause License.", "Released under the BSD License.", "BSD 3-Clause License"],
    "mpl-name": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                 "Licensed under the Mozilla Public License 2.0."],
    "public-domain": ["This is free and unencumbered software released into the public domain.", "This work is in the public domain."],
    "gpl2-only": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "version 2 as published by the Free Software Foundation."],
    "lgpl21-free": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                    "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "lgpl3-free": [f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                   "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
                   for what in ("program", "library")],
    "agpl3-free": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
                   "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "isc-grant": [f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, "
                  "provided that the above copyright notice and this permission notice appear in all copies." for both in ("and/or", "and")],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                   "in the documentation and/or other materials provided with the distribution."],
    "bsd-neither": [f"Neither the name of {owner} nor the names of its contributors may be used to endorse or promote products derived from this "
                    "software without specific prior written permission." for owner in ("the copyright holder", "the copyright owner", "the organization")],
    "item-1": ["1."], "item-2": ["2."], "item-3": ["3."],
    "epl2-terms": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
                   "available at https://www.eclipse.org/legal/epl-2.0/"],
    "cc0-waiver": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
}
# Text that is wrapped by hand runs on after a colon.
SENTENCES["mit-whole"] = [f"{SENTENCES['mit-grant'][0]} {SENTENCES['mit-notice'][0]}"]
SENTENCES["bsd-grant-1"] = [f"{SENTENCES['bsd-grant'][0]} 1."]
SENTENCES["bsd-grant-source"] = [f"{SENTENCES['bsd-grant'][0]} {SENTENCES['bsd-source'][0]}"]

_CC_KINDS = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivatives",
             "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
_CC_REGIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu(name: str, short: str, version: str) -> list[str]:
    major = version.removesuffix(".0")
    return [f"{name} v{version}", f"{name} v{major}", f"{name} version {major}", f"{name}, version {major}", f"{name} {version}",
            f"{short}-{version}", f"{short}v{major}", f"{short} v{major}", f"{short} {version}", f"{short} version {major}"]


#: Names that notices give to licences.
NAMES = {
    "MIT": ["MIT License", "MIT", "MIT License (MIT)"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache License Version 2.0", "Apache 2.0 License", "Apache-2.0", "Apache 2.0"],
    "GPL-2.0": _gnu("GNU General Public License", "GPL", "2.0") + ["GNU GPL v2", "GNU GPLv2"],
    "GPL-3.0": _gnu("GNU General Public License", "GPL", "3.0") + ["GNU GPL v3", "GNU GPLv3"],
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "LGPL", "3.0"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "AGPL", "3.0"),
    "ISC": ["ISC License", "ISC"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause License", "BSD-2-Clause", "Simplified BSD License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause License", "BSD-3-Clause", "New BSD License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License Version 2.0", "MPL 2.0", "MPL-2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0", "EPL 1.0", "EPL-1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "EPL 2.0", "EPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0-1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
} | {
    f"CC-{kind.upper()}-{version}": [f"CC {kind.upper()} {version}", f"CC-{kind.upper()}-{version}", f"Creative Commons {kind.upper()} {version}",
                                     *(f"Creative Commons {name} {version}{end}" for end in ("", " License", f" {region}", f" {region} License"))]
    for (kind, name), (version, region) in product(_CC_KINDS.items(), _CC_REGIONS.items())
}
_SUBJECTS = ["", *(f"{this} {what} is " for this, what in product(("This", "The"), ("project", "work", "software", "code", "library", "package", "program", "repository")))]
_VERBS = [f"{verb} under {article}" for verb, article in product(("licensed", "released", "distributed", "available"), ("", "the ", "a ", "the terms of the "))]
_FILES = ["LICENSE", "LICENSE.md", "LICENSE.txt", "[LICENSE](LICENSE)", "[LICENSE.md](LICENSE.md)", "[LICENSE](LICENSE.md)"]
_TAILS = ["", *(f" - see the {file} file for {more}" for file, more in product(_FILES, ("details", "more details")))]


def _notices() -> Iterator[tuple[str, str]]:
    """Licences and the sentences that place something under them."""
    for licence, names in NAMES.items():
        tails = [""] if licence.startswith("CC-") else _TAILS
        for name in names:
            yield licence, f"SPDX-License-Identifier: {name}"
            for subject, verb, tail in product(_SUBJECTS, _VERBS, tails):
                yield licence, f"{subject}{verb}{name}{tail}."


#: Sequences of sentence identifiers and the licence that each stands for, longer ones first.
RULES = [
    *(((*start, *item2, "bsd-binary", *item3, "bsd-neither"), "BSD-3-Clause")
      for start in (("bsd-grant", "item-1", "bsd-source"), ("bsd-grant-1", "bsd-source"), ("bsd-grant", "bsd-source"), ("bsd-grant-source",))
      for item2, item3 in ((("item-2",), ("item-3",)), ((), ()))),
    *(((*start, *item2, "bsd-binary"), "BSD-2-Clause")
      for start in (("bsd-grant", "item-1", "bsd-source"), ("bsd-grant-1", "bsd-source"), ("bsd-grant", "bsd-source"), ("bsd-grant-source",))
      for item2 in (("item-2",), ())),
    (("mit-whole",), "MIT"),
    (("mit-name", "mit-grant", "mit-notice"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("apache-name", "apache-comply", "apache-copy"), "Apache-2.0"),
    (("apache-comply", "apache-copy"), "Apache-2.0"),
    (("apache-name",), "Apache-2.0"),
    (("apache-comply",), "Apache-2.0"),
    (("mit-name",), "MIT"),
    (("mit-grant",), "MIT"),
    (("mit-notice",), "MIT"),
    (("gpl3-name",), "GPL-3.0"),
    (("gpl-free",), "GPL-3.0-or-later"),
    (("gpl2-name",), "GPL-2.0"),
    (("gpl2-free",), "GPL-2.0-or-later"),
    (("bsd-name", "bsd-grant"), "BSD-3-Clause"),
    (("bsd-name",), "BSD-3-Clause"),
    (("bsd-grant",), "BSD"),
    (("mpl-name",), "MPL-2.0"),
    (("public-domain",), "public-domain"),
    (("gpl2-only",), "GPL-2.0"),
    (("lgpl21-free",), "LGPL-2.1-or-later"),
    (("lgpl3-free",), "LGPL-3.0-or-later"),
    (("agpl3-free",), "AGPL-3.0-or-later"),
    (("isc-grant",), "ISC"),
    (("0bsd-grant",), "0BSD"),
    (("bsd-grant-1",), "BSD"),
    (("bsd-grant-source",), "BSD"),
    (("epl2-terms",), "EPL-2.0"),
    (("cc0-waiver",), "CC0-1.0"),
    *(((name,), name) for name in NAMES),
]


def _known_hashes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every known sentence, sorted, the number of each one's identifier, and the identifiers.

    Where a notice is also in SENTENCES, the identifier there counts.
    """
    known = [*_notices(), *((name, sentence) for name, variants in SENTENCES.items() for sentence in variants)]
    found = {}
    for row, texts in slices(pa.array([sentence for _, sentence in known])):
        pieces = split_sentences(texts)
        found |= zip(pieces.hashes[pieces.first[:-1]].tolist(), (name for name, _ in known[row : row + len(texts)]))
    order = sorted(found)
    names, number = np.unique([found[h] for h in order], return_inverse=True)
    return np.array(order, np.uint64), number.astype(np.int16), names


def match_rules(names: list[str], places: list[int]) -> list[tuple[str, int, int]]:
    """Licences found in sentence identifiers at the given places, each with its first and last match."""
    matches, i = [], 0
    while i < len(names):
        for sequence, licence in RULES:
            n = len(sequence)
            if tuple(names[i : i + n]) == sequence and places[i : i + n] == list(range(places[i], places[i] + n)):
                matches.append((licence, i, i + n - 1))
                i += n - 1
                break
        i += 1
    return matches


_MATCH = pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _matches(texts: Texts, known: np.ndarray, number: np.ndarray, names: np.ndarray, at_lines: bool) -> Iterator[tuple[int, int, int, str]]:
    """Text number, start and end of each licence found."""
    sentences = split_sentences(texts, at_lines)
    place = np.minimum(np.searchsorted(known, sentences.hashes), len(known) - 1)
    hits = np.flatnonzero(known[place] == sentences.hashes)
    owner = np.searchsorted(sentences.first, hits, "right") - 1
    for text in np.unique(owner).tolist():
        mine = hits[owner == text]
        for licence, a, b in match_rules(names[number[place[mine]]].tolist(), mine.tolist()):
            yield text, int(sentences.starts[mine[a]]), int(sentences.ends[mine[b]]), licence


def _scan(*known: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                found: list[list[dict]] = [[] for _ in range(len(texts))]
                both = [m for at_lines in (True, False) for m in _matches(texts, *known, at_lines)]
                reached = 0
                for text, start, end, licence in sorted(both, key=lambda m: (m[1], -m[2])):
                    if start >= reached:
                        begin = int(texts.offsets[text])
                        found[text].append({"licence": licence, "start": start - begin, "end": end - begin})
                        reached = end
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array([list(dict.fromkeys(m["licence"] for m in x)) for x in found], pa.list_(pa.string())),
                     pa.array(found, pa.list_(_MATCH))], ["doc_id", "licences", "matches"])

    return run


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``licences`` in order of appearance, and the ``matches``.

    A match says which bytes of the UTF-8 text name the licence.  Texts without a known licence sentence, null
    and empty ones included, have empty lists.  Further columns of ``docs`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan(*_known_hashes()), f"doc_id {kind}, licences array<string>, matches array<struct<licence:string,start:bigint,end:bigint>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
