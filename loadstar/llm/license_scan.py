"""Find the licence of every file, from its own text or the nearest folder above.

Passages that speak of a licence are compared with templates by the cosine of
their TF-IDF vectors: lines, paragraphs, comments and the whole file, against
identifiers, common headers and full licence texts. A version must be named to
be reported. A file takes its best matching passage. SPDX expressions go before
everything else in a file and are reported in full, and what a text says it is
not licensed under does not count. Files without a match inherit from licence files (``LICENSE``, ``COPYING``, ``NOTICE``): the
nearest folder on their path that holds one decides, ties going to the better
match and then to the name.

Null and empty texts match nothing and only inherit. Files with a null path
never inherit. Repeated rows are reported alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_COSINE = 0.6
#: Full texts share their legal vocabulary, so they must match more closely.
MIN_TEXT_COSINE = 0.9
TEXTS = Path(__file__).parent / "licences"
#: Names of licences, each with the versions it is known in; the first part builds the identifier.
NAMES = {
    "Apache": (("Apache License", "Apache"), ("1.0", "1.1", "2.0")),
    "GPL": (("GNU General Public License", "GNU GPL", "GPL"), ("1.0", "2.0", "3.0")),
    "LGPL": (("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"), ("2.0", "2.1", "3.0")),
    "AGPL": (("GNU Affero General Public License", "GNU AGPL", "AGPL"), ("1.0", "3.0")),
    "MPL": (("Mozilla Public License", "MPL"), ("1.0", "1.1", "2.0")),
    "GFDL": (("GNU Free Documentation License", "GFDL"), ("1.1", "1.2", "1.3")),
    "EPL": (("Eclipse Public License", "EPL"), ("1.0", "2.0")),
} | {f"CC-{kind}": ((f"CC {kind}", "Creative Commons " + name), ("1.0", "2.0", "2.5", "3.0", "4.0")) for kind, name in {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}
#: Licences without versions, and headers worded in their own way.
STATEMENTS = [
    ("MIT", "MIT License"), ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy"),
    ("BSL-1.0", "Boost Software License, Version 1.0"), ("ISC", "ISC License"), ("Unlicense", "The Unlicense"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-Clause license"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "Use of this source code is governed by a BSD 2-Clause license"), ("BSD-2-Clause", "BSD 2-Clause License"),
]
#: The notices that the GNU licences ask files to carry, for their name and version.
GNU_NOTICES = [
    "This program is free software; you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation; either version {} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the {} version {} as "
    "published by the Free Software Foundation.",
]
#: Notices that other licences ask files to carry.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See "
     "the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF "
     "licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
     "in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
     "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", "BSD-style license"),
]
#: Licences reported without a version or variant.
VAGUE = {*NAMES, "BSD"}
_SPDX = ["MIT", "ISC", "Unlicense", "BSL-1.0", "CC0-1.0", "BSD-2-Clause", "BSD-3-Clause"]
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
_HINT = re.compile(r"licen[cs]e|copyright|spdx|permission|redistribution", re.I)
_DECLARED = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*\w[\w.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*\w[\w.+-]*\)*)*)")
#: From the denial to the end of its sentence.
_DENIED = re.compile(r"\bnot\s+(?:licen[cs]ed|released|distributed|available|covered|published)\s+(?:under|by)\b"
                     r"(?:(?!\.\s|;|\n\W*\n).){0,200}", re.I | re.S)
_COMMENT = re.compile(r"/\*.*?\*/|<!--.*?-->|(?:^[ \t]*(?:#|//|--|;|%)[^\n]*(?:\n|\Z))+", re.S | re.M)


def _tokens(text: str) -> list[str]:
    """Lower-case words and version numbers; 'v2', '2' and '2.0' are the same version."""
    found = re.findall(r"\d+(?:\.\d+)*|\w+", re.sub(r"\bv(?=\d)", "", text.lower()))
    return [t.removesuffix(".0") for t in found]


def _templates() -> list[tuple[str, str, bool]]:
    """Licence identifier, text and whether it is a full licence text."""
    out = [(name, text, False) for name, text in STATEMENTS + NOTICES]
    spdx = list(_SPDX)
    for family, (names, versions) in NAMES.items():
        spdx += [f"{family}-{v}" for v in versions]
        for name in names:
            # A name without its version is reported as such.
            out += [(family, f"{lead}{name}", False) for lead in ("", "Licensed under the ") if " " in name]
            for v in versions:
                out += [(f"{family}-{v}", text.format(name, v), False) for text in (
                    "{} {}", "{} version {}", "Licensed under the {}, version {}", "Licensed under {} {}",
                    "This work is licensed under the {}, version {}", "This work is subject to the terms of the {}, version {}")]
    for family in ("GPL", "LGPL", "AGPL"):
        names, versions = NAMES[family]
        out += [(f"{family}-{v}", notice.format(name, v), False) for notice in GNU_NOTICES
                for name in names if name.endswith("License") for v in versions]
    out += [(name, f"SPDX-License-Identifier: {name}", False) for name in spdx]
    return out + [(path.stem, path.read_text(), True) for path in sorted(TEXTS.glob("*.txt"))]


class Matcher:
    """Compares passages with all templates by the cosine of their TF-IDF vectors."""

    def __init__(self):
        self._templates = [(name, Counter(_tokens(text)), full) for name, text, full in _templates()]
        seen = Counter(term for _, counts, _ in self._templates for term in counts)
        total = 1 + len(self._templates)
        self._idf = {term: math.log(total / (1 + n)) + 1 for term, n in seen.items()}
        self._unseen = math.log(total) + 1
        self._with_term = defaultdict(list)
        for i, (_, counts, _) in enumerate(self._templates):
            for term, w in self._vector(counts).items():
                self._with_term[term].append((i, w))
        self._versions = [{t for t in counts if t[0].isdigit()} if not full else set() for _, counts, full in self._templates]

    def _vector(self, counts: Counter) -> dict[str, float]:
        weights = {t: (1 + math.log(n)) * self._idf.get(t, self._unseen) for t, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def passage(self, text: str) -> tuple[bool, float, str] | None:
        """Whether the best match names a version, its cosine and its licence."""
        counts, dots = Counter(_tokens(text)), defaultdict(float)
        for term, w in self._vector(counts).items():
            for i, v in self._with_term.get(term, ()):
                dots[i] += w * v
        return max(((self._templates[i][0] not in VAGUE, round(dot, 9), self._templates[i][0]) for i, dot in dots.items()
                    if dot >= (MIN_TEXT_COSINE if self._templates[i][2] else MIN_COSINE) and self._versions[i] <= counts.keys()),
                   default=None)

    def declared(self, expression: str) -> tuple[bool, float, str] | None:
        """An SPDX expression with its identifiers as reported elsewhere; unknown ones stay when others are known."""
        out, closest = [], None
        for word in re.findall(r"[()]|[\w.+-]+", expression):
            known = None
            if word not in ("(", ")", "AND", "OR", "WITH") and out[-1:] != ["WITH"]:
                known = self.passage(f"SPDX-License-Identifier: {word}")
            if known:
                closest = min(closest or known[1], known[1])
            out.append(known[2] if known else word)
        return closest and (True, closest, " ".join(out).replace("( ", "(").replace(" )", ")"))

    def text(self, text: str | None) -> tuple[bool, float, str] | None:
        """The best match among a text's lines, paragraphs, comments and the whole of it."""
        if not text or not _HINT.search(text):
            return None
        declared = list(filter(None, map(self.declared, _DECLARED.findall(text))))
        if declared:
            return max(declared)
        text = _DENIED.sub(" ", text)
        parts = {text, *text.split("\n"), *re.split(r"\n\W*\n", text), *_COMMENT.findall(text)}
        return max(filter(None, (self.passage(p) for p in parts if _HINT.search(p))), default=None)


def _own_licences(files: DataFrame) -> DataFrame:
    """The best template per file id, from its own text."""
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher()
        for batch in batches:
            found = [(i, *best[1:], best[0]) for i, best in zip(batch["id"], map(matcher.text, batch["text"])) if best]
            yield pd.DataFrame(found, columns=["id", "cosine", "license", "exact"])

    kind = files.schema["id"].dataType.simpleString()
    return (files.select("id", "text").mapInPandas(match, f"id {kind}, cosine double, license string, exact boolean")
            .groupBy("id").agg(F.max(F.struct("exact", "cosine", "license")).alias("best"))
            .select("id", "best.cosine", "best.license"))


def scan_licences(files: DataFrame) -> DataFrame:
    """Return id, path, license, cosine and inherited_from for every (id, path, text) row."""
    own = files.select("id", "path").join(_own_licences(files), "id", "left")
    folder = lambda path: F.regexp_replace(path, r"/?[^/]*$", "")
    holders = (own.where(F.col("license").isNotNull() & F.col("path").rlike(_LICENCE_FILE))
               .groupBy(folder("path").alias("above")).agg(F.max(F.struct("cosine", "license")).alias("given")))
    parts = F.split("folder", "/")
    folders = own.where("license is null and path is not null").select(folder("path").alias("folder")).distinct()
    above = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"), parts.alias("parts"))
    nearest = (above.select("folder", "depth", F.array_join(F.slice("parts", 1, F.col("depth")), "/").alias("above"))
               .join(holders, "above").groupBy("folder")
               .agg(F.max(F.struct("depth", "above", "given.license")).alias("near")))
    return (own.withColumn("folder", F.when(F.col("license").isNull(), folder("path"))).join(nearest, "folder", "left")
            .select("id", "path", F.coalesce("license", "near.license").alias("license"), "cosine",
                    F.col("near.above").alias("inherited_from")))
