"""Licence scan of source trees.

Licence templates are short notices, file headers, and whole texts (of long
licences the opening). Every run of words as long as a template is compared
with it by the cosine of sparse TF-IDF vectors. Licence files speak for their
directory; a file without a notice of its own takes the licence of the nearest
directory above it, found by joins on paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch.llm.components import saved

_FSF = ("Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is "
        "not allowed.")
_WARRANTY = ("is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
             "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the")
_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
              "provided that the following conditions are met")
_BSD_TWO = (_BSD_START + ": 1. Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
            "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
            "materials provided with the distribution. ")
_BSD_THIRD = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission. ")
_BSD_END = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
            "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR "
            "ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED "
            "TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
            "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
            "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
            "POSSIBILITY OF SUCH DAMAGE.")


def _gnu(kind: str, version: str, date: str) -> tuple[str, ...]:
    """Title, file header and opening of a licence of the GNU family."""
    name = f"GNU {kind}General Public License"
    return (f"{name} version {version}", f"This work is licensed under the {name}, version {version}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            f"later version. This program {_WARRANTY} {name} for more details. You should have received a copy of the "
            f"{name} along with this program. If not, see https://www.gnu.org/licenses/",
            f"{name} Version {version}, {date} Free Software Foundation, Inc. {_FSF}")


#: Notices, headers and texts by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero ", "3", "19 November 2007 Copyright (C) 2007"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0", "Released under the Apache License 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        'REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and conditions for use, '
        "reproduction, and distribution as defined by Sections 1 through 9 of this document."),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License", _BSD_TWO + _BSD_END),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License", _BSD_START, _BSD_TWO + _BSD_THIRD + _BSD_END),
    "CC-BY-4.0": ("This work is licensed under the Creative Commons Attribution 4.0 International License, CC BY 4.0",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
    "GPL-2.0": _gnu("", "2", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-3.0": _gnu("", "3", "29 June 2007 Copyright (C) 2007"),
    "ISC": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE "
        'IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER "
        "IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE."),
    "LGPL-2.1": _gnu("Lesser ", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-3.0": _gnu("Lesser ", "3", "29 June 2007 Copyright (C) 2007"),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that '
        "creates, contributes to the creation of, or owns Covered Software."),
}
#: From this many words a template is a header or text. These tell licences apart that share a notice, so they go first.
LONG = 30
_WORD = re.compile(r"[a-z0-9][a-z0-9.-]*[a-z0-9]|[a-z0-9]")
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"


def _terms(line: str) -> list[str]:
    return _WORD.findall(line.lower())


def _term_counts(vocabulary: frozenset[str]):
    """How many texts hold each template word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(vocabulary.intersection(_terms(text.as_py() or "")))
        yield pa.record_batch([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["term", "n"])

    return run


def _scan(templates: dict[str, tuple[str, ...]], idf: dict[str, float], threshold: float):
    """The best template of each text over all runs of words as long as a template."""
    at = {w: i for i, w in enumerate(sorted(idf))}
    unseen = max(idf.values(), default=0.0)
    square = np.array([idf[w] ** 2 for w in at] + [unseen**2])
    known = []
    for name in sorted(templates):
        for terms in map(_terms, templates[name]):
            counts = Counter(terms)
            part = np.zeros(len(square))
            part[[at[w] for w in counts]] = [n * idf[w] ** 2 for w, n in counts.items()]
            known.append((len(terms) >= LONG, name, len(terms), part / np.sqrt(
                sum((n * idf[w]) ** 2 for w, n in counts.items()))))
    known.sort(key=lambda k: not k[0])
    # By place and template: the word's share of the template's squared length.
    share = np.stack([k[3] ** 2 for k in known], axis=1) / np.maximum(square, 1e-12)[:, None]

    def best(text: str) -> tuple[str | None, float]:
        terms = _terms(text)
        place = np.array([at.get(w, -1) for w in terms], dtype=np.int64)
        # No run is nearer to a template than the words that the whole text shares with it.
        reach = share[np.unique(place)].sum(axis=0)
        if not (reach >= threshold * threshold - 1e-9).any():
            return None, 0.0
        size = np.concatenate(([0.0], np.cumsum(square[place])))
        name, score, header = None, threshold, False
        for (long, label, width, part), most in zip(known, reach.tolist(), strict=True):
            if header and not long:
                break
            if most < score * score - 1e-9:
                continue
            width = min(width, len(terms))
            shared = np.concatenate(([0.0], np.cumsum(part[place])))
            shared = shared[width:] - shared[:-width]
            # Repeated words only make a run's vector longer, so this is never below the cosine.
            bound = shared / np.sqrt(size[width:] - size[:-width])
            maybe = np.flatnonzero(bound >= score)
            for i in maybe[np.argsort(-bound[maybe], kind="stable")].tolist():
                if bound[i] < score:
                    break
                norm = sum((n * idf.get(w, unseen)) ** 2 for w, n in Counter(terms[i : i + width]).items())
                likeness = min(float(shared[i] / np.sqrt(norm)), 1.0)
                if likeness > score or name is None and likeness >= score:
                    name, score, header = label, likeness, long
        return (name, score) if name else (None, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best(t.as_py() or "") for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["path", "license", "likeness"])

    return run


def scan_licenses(files: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, threshold: float = 0.6) -> DataFrame:
    """The licence of every file: its own notice, or that of the nearest directory above with a licence file.

    ``files`` has path (parts separated by /) and text. Returns one row per
    file: path, license (null: none found), likeness (cosine of its own notice
    with that template, 0 without one), license_dir (the directory it comes
    from; null for an own notice). Of several licence files in a directory the
    one most like a template counts, ties by name. Null texts have no notice;
    rows with a null path are left out; paths must be distinct.
    """
    templates = templates or TEMPLATES
    files = files.select("path", "text").filter("path is not null")
    vocabulary = frozenset(w for texts in templates.values() for t in texts for w in _terms(t))
    seen = {r["term"]: r["n"] for r in files.select("text").mapInArrow(_term_counts(vocabulary), "term string, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    count = files.count()
    idf = {w: float(np.log((1 + count) / (1 + seen.get(w, 0))) + 1) for w in vocabulary}
    own = saved(files.select("path", "text").mapInArrow(
        _scan(templates, idf, threshold), "path string, license string, likeness double"), "licenses")
    parts = F.split("path", "/")
    own = own.withColumn("dir", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/"))
    spoken = (own.filter(F.col("license").isNotNull() & F.element_at(parts, -1).rlike(_LICENCE_FILE))
              .groupBy("dir").agg(F.max_by("license", F.struct("likeness", "license")).alias("dir_license")))
    steps = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.when(F.col("dir") == "", 0).otherwise(F.size(steps))),
                        lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (own.select("dir").distinct().select("dir", F.posexplode(above).alias("depth", "above"))
               .join(spoken.withColumnRenamed("dir", "above"), "above")
               .groupBy("dir").agg(F.max_by(F.struct("above", "dir_license"), "depth").alias("from")))
    return own.join(nearest, "dir", "left").select(
        "path", F.coalesce("license", "from.dir_license").alias("license"), "likeness",
        F.when(F.col("license").isNull(), F.col("from.above")).alias("license_dir"))
