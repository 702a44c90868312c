"""Licences of files in a tree, from their own notices or from the nearest directory above that states one.

Statements that speak of a licence are compared with templates by the cosine of their TF-IDF vectors: single lines,
sentences that run over several lines, paragraphs and whole header blocks.  Licence files are compared whole as well.
The templates are the full licence texts, their standard headers and short notices.  A file without a notice of its own takes the licence of the nearest ancestor directory with a
licence file.  That is settled once for each directory that holds files, by joining its ancestors' paths with the
directories of licence files, so the work follows the number of directories rather than files times depth.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PROGRAM = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by "
    "the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
_WARRANTY = (
    " This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
    "FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details. You should have received a copy of the GNU {kind}General "
    "Public License along with this {work}. If not, see <https://www.gnu.org/licenses/>."
)


def _gnu_headers(name: str, kind: str, version: str) -> list[tuple[str, str]]:
    """Programs and libraries alike, so that the name of the licence decides and not that of the work."""
    return [(name, text.format(work=work, kind=kind, version=version)) for work in ("program", "library") for text in (_PROGRAM, _PROGRAM + _WARRANTY)]


#: Short notices and standard headers of common licences.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the "
        "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3."),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    *_gnu_headers("GPL-2.0", "", "2"),
    *_gnu_headers("GPL-3.0", "", "3"),
    *_gnu_headers("LGPL-2.1", "Lesser ", "2.1"),
    *_gnu_headers("LGPL-3.0", "Lesser ", "3"),
    *_gnu_headers("AGPL-3.0", "Affero ", "3"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
#: What the text of a licence has beyond that of a close relative: the relative, its words to replace, and more text.
RELATIVES = {
    "AGPL-3.0": (
        "GPL-3.0",
        ("GNU General Public", "GNU Affero General Public"),
        "if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network an opportunity to "
        "receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge",
    ),
    "CC-BY-NC-4.0": (
        "CC-BY-4.0",
        ("Attribution 4.0", "Attribution-NonCommercial 4.0"),
        "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation. reproduce and Share the Licensed Material, in whole "
        "or in part, for NonCommercial purposes only; and produce, reproduce, and Share Adapted Material for NonCommercial purposes only. including when the Licensed Material "
        "is used other than for NonCommercial purposes.",
    ),
}


def full_texts() -> list[tuple[str, str]]:
    """The full licence texts, and the part of each that speaks of a licence when it stands as a header."""
    folder = package_files("ledgerline.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)}
    for name, (relative, (old, new), more) in RELATIVES.items():
        texts[name] = texts[relative].replace(old, new) + more
    conditions = [(name, text[text.index("Redistribution and") : text.index("THIS SOFTWARE")]) for name, text in texts.items() if name.startswith("BSD")]
    return [*texts.items(), *conditions]


_WORD = re.compile(r"[a-z]+|[0-9]+")
_VERSION = re.compile(r"-(\d+)\.(\d+)$")
#: Line ends with the comment marks after them, breaks between paragraphs, and ends of sentences.
_MARKS = re.compile(rb"\n[^A-Za-z0-9\x80-\xff\n]*+")
_BREAK = re.compile(rb"\n[^A-Za-z0-9\x80-\xff\n]*+(?=\n)")
_SENTENCE = re.compile(rb"(?<=[.!?])\s+(?=[A-Z])")
_MENTION = re.compile(rb"licen[cs]|permission|redistribut")
LICENSE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice)(?:\.[a-z]+)?$"


class Templates:
    """TF-IDF vectors of the templates, over the templates' own words."""

    def __init__(self, templates=None):
        counts = [(name, Counter(_WORD.findall(text.lower()))) for name, text in templates or (*TEMPLATES, *full_texts())]
        documents = Counter(w for _, c in counts for w in c)
        self.weight = {w: 1 + math.log((1 + len(counts)) / (1 + n)) for w, n in documents.items()}
        self.names = [name for name, _ in counts]
        # A licence with versions is only stated together with its version.
        self.versions = [{n for n in found.groups() if n != "0"} if (found := _VERSION.search(name)) else set() for name in self.names]
        self.holders: dict[str, list[tuple[int, float]]] = {}  # the templates that hold a word, with its share of their vectors
        for k, (_, c) in enumerate(counts):
            for w, x in self.vector(c).items():
                self.holders.setdefault(w, []).append((k, x))

    def vector(self, words: Counter[str]) -> dict[str, float]:
        found = {w: n * self.weight[w] for w, n in words.items() if w in self.weight}
        length = math.sqrt(sum(x * x for x in found.values()))
        return {w: x / length for w, x in found.items()} if length else {}

    def best(self, text: str) -> tuple[float, str | None]:
        own, cosines = self.vector(Counter(_WORD.findall(text.lower()))), [0.0] * len(self.names)
        for w, x in own.items():
            for k, y in self.holders[w]:
                cosines[k] += x * y
        return max(((cosine, name) for cosine, name, version in zip(cosines, self.names, self.versions) if version <= own.keys()), key=lambda found: found[0], default=(0.0, None))


def notice_lines(text: bytes) -> list[bytes]:
    """The lines that mention a licence, each once, in time linear in the text."""
    low, at, lines = text.lower(), 0, []
    if b"licen" in low or b"permission" in low or b"redistribut" in low:
        while found := _MENTION.search(low, at):
            begin, at = low.rfind(b"\n", at, found.start()) + 1 or at, low.find(b"\n", found.end())
            at = len(low) if at < 0 else at
            lines.append(text[begin:at])
    return lines


def statements(text: bytes) -> list[bytes]:
    """What may state a licence, each once: the lines that mention one, and the sentences, paragraphs and runs of paragraphs that do."""
    found = dict.fromkeys(notice_lines(text))
    if found:
        run: list[bytes] = []
        for paragraph in (*_BREAK.split(text), b""):
            if _MENTION.search(paragraph.lower()):
                run.append(_MARKS.sub(b" ", paragraph))
                found |= dict.fromkeys(s for s in _SENTENCE.split(run[-1]) if _MENTION.search(s.lower()))
                found[run[-1]] = None
            elif run:
                found[b" ".join(run)] = None
                run = []
    return list(found)


def notice(text: Column, whole: Column, least_cosine: float = 0.8) -> Column:
    """The licence a text states, with the cosine to its template: null below ``least_cosine`` or without a notice.

    The text's statements are compared one by one, and where ``whole`` holds the entire text too; the best match
    counts, the first of equals.
    """
    templates = Templates()

    @F.arrow_udf("license string, cosine double")
    def of_batch(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, wholes in batches:
            out = []
            for text, entire in zip(texts, wholes):
                text = text.as_py() or b""
                parts = [line.decode("utf-8", "replace") for line in statements(text)]
                if entire.as_py() and text:
                    parts.append(text.decode("utf-8", "replace"))
                cosine, name = max((templates.best(p) for p in parts), key=lambda found: found[0], default=(0.0, None))
                out.append({"license": name, "cosine": cosine} if cosine >= least_cosine else None)
            yield pa.array(out, pa.struct([("license", pa.string()), ("cosine", pa.float64())]))

    return of_batch(text.cast("binary"), F.coalesce(whole, F.lit(False)))


def scan_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """(doc_id, path, license, cosine, inherited_from) for every file.

    ``inherited_from`` is the directory whose licence file decided, null where the file's own notice did.  Where a
    directory has several licence files, the best match counts, then the first name.  A null path has no directory
    and inherits nothing; a null text states nothing.
    """
    path = F.col(path_column)
    own = files.select(F.col(id_column).alias("doc_id"), path.alias("path"), notice(F.col(text_column), path.rlike(LICENSE_FILE)).alias("own"))
    own = own.withColumn("directory", F.regexp_replace("path", "/?[^/]*$", "")).checkpoint()
    stated = (
        own.filter(F.col("own").isNotNull() & F.col("path").rlike(LICENSE_FILE))
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.max_by("own", F.struct(F.col("own.cosine"), F.col("own.license"))).alias("above"))
    )
    steps = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    directories = own.select("directory").filter("directory is not null").distinct()
    nearest = (
        directories.select("directory", F.explode(ancestors).alias("ancestor"))
        .distinct()
        .join(stated, "ancestor")
        .groupBy(F.col("directory").alias("at"))
        .agg(F.max_by(F.struct("ancestor", "above"), F.length("ancestor")).alias("near"))
        .checkpoint()
    )
    inherits = F.col("own").isNull() & F.col("near").isNotNull()
    return own.join(nearest, F.col("directory") == F.col("at"), "left").select(
        "doc_id",
        "path",
        F.coalesce("own.license", "near.above.license").alias("license"),
        F.coalesce("own.cosine", "near.above.cosine").alias("cosine"),
        F.when(inherits, F.col("near.ancestor")).alias("inherited_from"),
    )
