"""Which licence applies to each file of a source tree.

A licence is recognised by the TF-IDF cosine between a line or paragraph of the file
and known notices; word weights come from the whole corpus. A notice only counts where
the parts of the licence's identifier that it names, such as the version, are there too,
so a licence does not get the name of a relative. A file without a notice
of its own inherits the licence file of its nearest ancestor directory, found by
joining the paths of directories.

Defined results: a null or empty text has no notice; a file with a null path inherits
nothing; repeated rows get the same answer; of several licence files in a directory
the most similar one counts, then the first by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagebench.llm.text import Block, text_blocks
from storagebench.session import cut_lineage

MIN_SIMILARITY = 0.6
#: Lines or paragraphs compared with all notices at once.
SEGMENTS = 4096
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|copyright|notice)([-._].*)?$"

_GNU = [
    ("GPL", "General Public License", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    ("LGPL", "Library General Public License", {"2": "June 1991"}),
    ("LGPL", "Lesser General Public License", {"2.1": "February 1999", "3": "29 June 2007"}),
    ("AGPL", "Affero General Public License", {"3": "19 November 2007"}),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_VERSIONED = [
    ("Apache", "Apache License", ["1.0", "1.1", "2.0"]),
    ("MPL", "Mozilla Public License", ["1.0", "1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("CDDL", "Common Development and Distribution License", ["1.0", "1.1"]),
    ("EUPL", "European Union Public Licence", ["1.1", "1.2"]),
    ("OFL", "SIL Open Font License", ["1.0", "1.1"]),
    ("Artistic", "Artistic License", ["1.0", "2.0"]),
    ("BSL", "Boost Software License", ["1.0"]),
]
_NAMED = {
    "MIT": "MIT License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSD-4-Clause": "BSD 4-Clause License",
    "0BSD": "BSD Zero Clause License",
    "ISC": "ISC License",
    "Zlib": "zlib License",
}
_TEXTS = [
    ("MIT-0", "MIT No Attribution"),  # before the MIT text, which follows it in such files
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license (the Software) to use, reproduce, display, distribute, execute, and transmit the Software, and to "
        "prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
    ),
    (
        "BSD-4-Clause",
        "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
        "This product includes software developed by the organization.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute "
        "it freely, subject to the following restrictions",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    ("GPL-1.0-or-later", "This work is licensed under the GNU General Public License."),
    ("LGPL-2.0-or-later", "This library is licensed under the GNU Lesser General Public License."),
    ("AGPL-1.0-or-later", "This program is licensed under the GNU Affero General Public License."),
]
#: A text with notices of both has the second licence: the first one's notice is a part of it, or leaves the version open.
MORE_SPECIFIC = [
    ("BSD-2-Clause", "BSD-3-Clause"),
    ("BSD-3-Clause", "BSD-4-Clause"),
    *[("GPL-1.0-or-later", f"GPL-{version}") for version in ("1.0", "2.0", "3.0")],
    *[("LGPL-2.0-or-later", f"LGPL-{version}") for version in ("2.0", "2.1", "3.0")],
    ("AGPL-1.0-or-later", "AGPL-3.0"),
]


def _common_notices() -> list[tuple[str, str]]:
    found = list(_TEXTS)
    for short, name, versions in _GNU:
        for version, date in versions.items():
            texts = [
                f"This work is licensed under the GNU {name}, version {version}.",
                f"GNU {name} Version {version}, {date}",
                f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
                f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
                f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version {version} "
                "as published by the Free Software Foundation.",
                f"Licensed under the {short}v{version}.",
                f"Licensed under the {short} {version}.",
            ]
            found += [(f"{short}-{version if '.' in version else version + '.0'}", text) for text in texts]
    for short, name in _CREATIVE_COMMONS.items():
        for version, scope in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
            texts = [f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {name} {version} {scope} License."]
            found += [(f"CC-{short}-{version}", text) for text in texts]
    for short, name, versions in _VERSIONED:
        found += [(f"{short}-{version}", f"Licensed under the {name}, Version {version}.") for version in versions]
        found += [(f"{short}-{version}", f"{name} {version}") for version in versions]
    for licence, name in _NAMED.items():
        found += [(licence, f"Released under the {name}."), (licence, name)]
    return found + [(licence, f"SPDX-License-Identifier: {licence}") for licence in dict.fromkeys(licence for licence, _ in found)]


#: Common short and long notices by SPDX identifier.
NOTICES: list[tuple[str, str]] = _common_notices()


@dataclass
class Weights:
    """Vocabulary of the notices with inverse document frequencies, the notices' unit vectors, and the words each cannot do without."""

    words: np.ndarray
    idf: np.ndarray
    unknown: float
    vectors: np.ndarray  # notices x words
    needed: np.ndarray  # notices x words

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary, or its length for an unknown word."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))


def _plain_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, starts, _, hashes = block.words(fold_case=True, punctuation=False)
    return row, starts, hashes


def _needed_words(notice: tuple[str, str]) -> str:
    """The names and numbers of the licence's identifier that its notice holds."""
    name, text = (re.findall("[a-z0-9]+", part.lower()) for part in notice)
    return " ".join(word for word in name if word in text and word != "0")


def learn_weights(files: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> Weights:
    """Document frequencies of the notices' words over all texts of ``files``."""
    parts = [_plain_words(block) for text in notices for block in text_blocks(pa.array([text[1]]))]
    words = np.unique(np.concatenate([hashes for *_, hashes in parts]))
    blank = Weights(words, np.ones(len(words)), 1.0, *[np.zeros((0, len(words)))] * 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(len(words) + 1, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for block in text_blocks(batch.column(0)):
                row, _, hashes = _plain_words(block)
                place = blank.find(hashes)
                known = place < len(words)
                pairs = np.unique(row[known] * len(words) + place[known])
                counts[:-1] += np.bincount(pairs % len(words), minlength=len(words))
        counts[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])

    counted = files.select(F.col("text").cast("string")).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = np.zeros(len(words) + 1, np.int64)
    for word, n in counted.collect():  # one row per word of the notices
        found[word] = n
    idf = np.log((2 + found[-1]) / (1 + found[:-1]))
    vectors = np.stack([np.bincount(blank.find(hashes), minlength=len(words)) * idf for *_, hashes in parts])
    needed = np.zeros(vectors.shape, np.float32)
    for block in text_blocks(pa.array([_needed_words(notice) for notice in notices])):
        row, _, hashes = _plain_words(block)
        needed[block.first_row + row, blank.find(hashes)] = 1
    return Weights(words, idf, float(np.log(2 + found[-1])), vectors / np.linalg.norm(vectors, axis=1, keepdims=True), needed)


def _similarities(block: Block, weights: Weights, names: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its highest cosine over all lines and paragraphs, and the notice it is for; 0 if below ``least``."""
    row, starts, hashes = _plain_words(block)
    line_row, line_starts, line_ends, _ = block.lines()
    blank = np.diff(np.searchsorted(starts, np.append(line_starts, len(block.data)))) == 0
    new = np.append(True, line_row[1:] != line_row[:-1]) if len(line_row) else np.zeros(0, bool)
    line = np.searchsorted(line_starts, starts, side="right") - 1
    best, which = np.zeros(block.rows), np.zeros(block.rows, np.int64)
    texts, notices, cosines = [], [], []
    place, known_words = weights.find(hashes), len(weights.words)
    for segment in (line, np.cumsum(new | blank)[line]):
        # Term frequencies: the runs of equal words within a segment.
        order = np.lexsort((hashes, segment))
        first = np.append(True, (np.diff(segment[order]) != 0) | (np.diff(hashes[order]) != 0)) if len(order) else np.zeros(0, bool)
        at = np.flatnonzero(first)
        count = np.diff(np.append(at, len(order)))
        owner, term = segment[order[at]], place[order[at]]
        weight = count * np.append(weights.idf, weights.unknown)[term]
        if not len(at):
            break
        size = int(owner.max()) + 1
        norm = np.sqrt(np.bincount(owner, weight**2, size))
        text_of = np.zeros(size, np.int64)
        text_of[segment] = row
        # No cosine exceeds the known words' share of the length.
        known = np.sqrt(np.bincount(owner, weight**2 * (term < known_words), size))
        near = np.flatnonzero((norm > 0) & (known >= (least - 1e-9) * norm))
        hit = (term < known_words) & np.isin(owner, near)
        owner, term, weight = owner[hit], term[hit], weight[hit]
        for part in np.split(near, range(SEGMENTS, len(near), SEGMENTS)):
            a, b = np.searchsorted(owner, [part[0], part[-1] + 1]) if len(part) else (0, 0)
            vectors = np.zeros((len(part), known_words))
            vectors[np.searchsorted(part, owner[a:b]), term[a:b]] = weight[a:b]
            cosine = vectors @ weights.vectors.T / norm[part, None]
            whole = (vectors > 0).astype(np.float32) @ weights.needed.T >= weights.needed.sum(axis=1)
            holder, notice = np.nonzero(whole & (cosine >= least))
            texts.append(text_of[part[holder]])
            notices.append(notice)
            cosines.append(cosine[holder, notice])
    if not texts:
        return best, which
    text, notice, cosine = (np.concatenate(side) for side in (texts, notices, cosines))
    order = np.lexsort((-notice, np.round(cosine, 9), text))
    text, notice, cosine = text[order], notice[order], cosine[order]
    best[text], which[text] = cosine, notice  # the last of each text stays
    for general, specific in MORE_SPECIFIC:
        better = (names[notice] == specific) & (names[which] == general)[text]
        best[text[better]], which[text[better]] = cosine[better], notice[better]
    return best, which


def find_notices(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id`` and ``path`` of each file with its own ``license`` and its ``similarity``, both null below the limit."""
    weights = learn_weights(files, notices)
    names = np.array([name for name, _ in notices], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_similarities(block, weights, names, min_similarity) for block in text_blocks(batch.column(2))]
            if parts:
                best, which = (np.concatenate(side) for side in zip(*parts))
                low = best < min_similarity
                found = [pa.array(names[which], pa.string(), mask=low), pa.array(np.minimum(best, 1.0), mask=low)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found], ["doc_id", "path", "license", "similarity"])

    kind = files.schema["doc_id"].dataType.simpleString()
    rows = files.select("doc_id", F.col("path").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id {kind}, path string, license string, similarity double")


def scan_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The licence of each file (``doc_id``, ``path``, ``text``): its own, or that of the nearest directory above.

    Returns ``doc_id``, ``path``, ``license``, ``similarity`` and ``inherited_from``, the
    licence file that decides where the file has no notice itself.
    """
    own = cut_lineage(find_notices(files, notices, min_similarity))
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    top = F.struct("similarity", F.struct(F.col("license"), F.col("path")).alias("file"))
    licensed = own.where(F.col("license").isNotNull() & name.rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.max(top).alias("top"))
    licensed = cut_lineage(licensed)  # stored, so the join can be split at directories that many files lie below
    folders = own.where("path is not null").select(folder.alias("folder")).distinct()
    steps = F.expr("transform(sequence(0, size(split(folder, '/'))), n -> struct(n as depth, array_join(slice(split(folder, '/'), 1, n), '/') as above))")
    above = folders.select("folder", F.explode(steps).alias("s")).select("folder", "s.depth", "s.above")
    nearest = above.join(licensed, "above").groupBy("folder").agg(F.max(F.struct("depth", "top")).alias("near"))
    nearest = nearest.select(F.col("folder").alias("_folder"), F.col("near.top.file").alias("_file"), F.col("near.top.similarity").alias("_similarity"))
    joined = own.withColumn("_own", folder).join(nearest, F.col("_own") == F.col("_folder"), "left")
    inherits = F.col("license").isNull()
    return joined.select(
        "doc_id",
        "path",
        F.coalesce("license", "_file.license").alias("license"),
        F.coalesce("similarity", "_similarity").alias("similarity"),
        F.when(inherits, F.col("_file.path")).alias("inherited_from"),
    )
