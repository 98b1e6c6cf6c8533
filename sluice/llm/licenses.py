"""Licence scans of file trees.

An SPDX identifier states a licence by itself.  Otherwise a file's leading comment,
or a whole licence file, is compared with full licence texts and notices by the
cosine of sparse TF-IDF vectors, and if it is like none, each line that speaks of a
licence with short statements.  A file that states no licence inherits that of the
licence file in its nearest ancestor directory.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm import tables

#: Licences and notices by which files state them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted. BSD License, 3 clause."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


def _gnu_notice(kind: str, version: int) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program "
            "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
            f"FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details. You should have received a copy of the "
            f"GNU {kind}General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.")


#: Licences whose full texts are in the folder ``license_texts``.
FULL_TEXTS = ("MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause")
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
     "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
     "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
     "implied. See the License for the specific language governing permissions and limitations under the License."),
    ("GPL-2.0", _gnu_notice("", 2)), ("GPL-3.0", _gnu_notice("", 3)), ("LGPL-3.0", _gnu_notice("Lesser ", 3)), ("AGPL-3.0", _gnu_notice("Affero ", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
     "this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)
#: A comment or file is a full licence text or notice if their cosine is at least this.
LEAST_WHOLE_COSINE = 0.8
#: A file states a licence if its best cosine is at least this.
LEAST_COSINE = 0.6
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"

_TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_MARKS = ".,;:!?\"'()[]<>-"
#: Passages without any of these words are no header of a licence.
_SIGN = re.compile(r"(?i)licen[cs]e|copyright|spdx|permission is hereby|redistribution")


_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[A-Za-z0-9.+-]+\)?)*)")
#: The comment at the start of a file, after a line that names its interpreter.
_HEADER = re.compile(r"\A(?:#!.*\n)?\s*+(/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"\"\"[\s\S]*?\"\"\"|(?:[ \t]*+(?:#|//|--|;|%).*+(?:\n|\Z)|[ \t]*+\n)++)")
#: Who holds the rights says nothing about the licence.
_HOLDER = re.compile(r"(?im)^[^\w\n]*+(copyright\b.*\d{4}.*|all rights reserved[^\w\n]*+)$")
#: The GNU licences share most of their text, so the title tells them apart.
_GNU_TITLE = re.compile(r"\A\W*GNU (LESSER |AFFERO |)GENERAL PUBLIC LICENSE\s+Version (\d(?:\.\d)?)", re.IGNORECASE)


def _terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


_VOCABULARY = sorted({term for _, text in TEMPLATES for term in _terms(text)})


def declared(text: str) -> str | None:
    """The licence that an SPDX identifier or the title of a GNU licence names."""
    if found := _SPDX.search(text):
        return re.sub(r"(?<=\d)(-only|-or-later|\+)(?![\w.-])", "", found[1])
    if found := _GNU_TITLE.match(text):
        return {"l": "L", "a": "A"}.get(found[1][:1].lower(), "") + "GPL-" + (found[2] if "." in found[2] else found[2] + ".0")
    return None


def _passages(text: str) -> Iterator[str]:
    """The lines that speak of a licence."""
    if _SIGN.search(text):
        yield from (line for line in text.split("\n") if _SIGN.search(line))


def document_frequencies(files: DataFrame, vocabulary: list[str]) -> tuple[int, dict[str, int]]:
    """The number of files, and in how many each term of the vocabulary occurs, counted over all whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        wanted = frozenset(vocabulary)
        for batch in tables.slices(batches, 0, 8_000_000):
            for text in batch.column(0).to_pylist():
                seen.update(wanted.intersection({word.strip(_MARKS) for word in set((text or "").lower().split())}))
                seen[""] += 1
        yield pa.RecordBatch.from_pydict({"term": list(seen), "n": list(seen.values())}, pa.schema({"term": pa.string(), "n": pa.int64()}))

    counts = {r[0]: r[1] for r in files.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n")).collect()}
    return counts.pop("", 0), counts


def stated_licenses(files: DataFrame) -> DataFrame:
    """Add ``stated`` (licence or null) and its ``cosine`` to files with a ``path`` and a ``text``, which is dropped."""
    full = [(name, pkgutil.get_data("sluice.llm", f"license_texts/{name}.txt").decode()) for name in FULL_TEXTS]
    wholes = [(name, _HOLDER.sub("", text)) for name, text in (*full, *NOTICES)]
    n, counts = document_frequencies(files, sorted({*_VOCABULARY, *(term for _, text in wholes for term in _terms(text))}))
    all_weights = {term: 1 + math.log((1 + n) / (1 + count)) for term, count in counts.items()}
    unseen = 1 + math.log(1 + n)
    weight = {term: 1 + math.log((1 + n) / (1 + counts.get(term, 0))) for term in _VOCABULARY}
    other = sum(weight.values()) / len(weight)  # terms of no template make a passage less like any

    def vector(text: str, weight: dict[str, float] = weight, other: float = other) -> dict[str, float]:
        found = {term: times * weight.get(term, other) for term, times in Counter(_terms(text)).items()}
        norm = math.sqrt(sum(v * v for v in found.values())) or 1.0
        return {term: v / norm for term, v in found.items()}

    templates = [(name, vector(text)) for name, text in TEMPLATES]

    whole_templates = [(name, vector(text, all_weights, unseen)) for name, text in wholes]

    def most_like(text: str) -> tuple[float, str]:
        """The full text or notice that is most like the text as a whole."""
        passage = vector(_HOLDER.sub("", text), all_weights, unseen)
        return max((sum(v * template.get(term, 0.0) for term, v in passage.items()), name) for name, template in whole_templates)

    def best(text: str, is_license: bool) -> tuple[str | None, float]:
        if not _SIGN.search(text):
            return None, 0.0
        if name := declared(text):
            return name, 1.0
        header = _HEADER.match(text)
        for whole in ([text] if is_license else []) + ([header[1]] if header and _SIGN.search(header[1]) else []):
            cosine, name = most_like(whole)
            if cosine >= LEAST_WHOLE_COSINE:
                return name, cosine
        found = [(sum(v * template.get(term, 0.0) for term, v in passage.items()), -place)
                 for passage in map(vector, _passages(text)) for place, (_, template) in enumerate(templates)]
        cosine, place = max(found, default=(0.0, 0))
        return (templates[-place][0] if cosine >= LEAST_COSINE else None), cosine

    kept = [c for c in files.columns if c.lower() not in {"text", "stated", "cosine", "license", "inherited_from"}]
    schema = files.select(*kept).schema.add("stated", "string").add("cosine", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches, 0, 8_000_000):
            paths = batch.column("path").to_pylist()
            names, cosines = zip(*(best(text or "", bool(re.match(LICENSE_FILE, (path or "").rpartition("/")[2])))
                                   for text, path in zip(batch.column(0).to_pylist(), paths)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names, pa.string()), pa.array(cosines, pa.float64())], names=schema.names)

    return files.select("text", *kept).mapInArrow(run, schema)


def find_licenses(files: DataFrame) -> DataFrame:
    """Per file of a tree (``path``, ``text``): ``stated``, ``cosine``, ``license`` and ``inherited_from``.

    ``license`` is what the file states, or else what the licence file of its nearest ancestor directory states;
    ``inherited_from`` is that directory, "" for the top.  If a directory has several licence files, the one most
    like a template counts, of equals the first by path.  Files without text, or with a null path, state or inherit
    nothing.  Repeated paths are files of their own.  Other columns pass unchanged; given ones named like a new one
    are dropped.
    """
    scanned = tables.stored(stated_licenses(files), "licenses-stated")
    folder = F.regexp_replace(F.regexp_extract("path", r"^(.*)/[^/]*$", 1), "/+$", "")
    scanned = scanned.withColumn("_folder", F.when(F.col("path").isNotNull(), folder))
    is_license = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)
    granted = scanned.where(is_license & F.col("stated").isNotNull()).groupBy(F.col("_folder").alias("_ancestor")).agg(
        F.min(F.struct((-F.col("cosine")).alias("order"), "path", "stated"))["stated"].alias("_granted"))
    parts = F.split("_folder", "/")
    folders = scanned.where("_folder IS NOT NULL").select("_folder").distinct()
    ancestors = folders.select("_folder", F.explode(F.sequence(F.lit(0), F.when(F.col("_folder") == "", 0).otherwise(F.size(parts)))).alias("_depth"))
    ancestors = ancestors.withColumn("_ancestor", F.array_join(F.slice(parts, F.lit(1), F.col("_depth")), "/"))
    nearest = ancestors.join(granted, "_ancestor").groupBy("_folder").agg(F.max(F.struct("_depth", "_ancestor", "_granted")).alias("_nearest"))
    joined = scanned.join(nearest, "_folder", "left")
    inherited = F.when(F.col("stated").isNull(), F.col("_nearest"))
    return joined.select(*[c for c in scanned.columns if c != "_folder"], F.coalesce("stated", inherited["_granted"]).alias("license"),
                         inherited["_ancestor"].alias("inherited_from"))
