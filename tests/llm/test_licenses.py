"""Licence notices and their inheritance along paths, in a small made-up source tree."""

import math
import random
from collections import Counter

from storagebench.llm.licenses import NOTICES, find_notices, scan_licenses
from tests.llm.rows import sentence

FILES = [
    (1, "a/LICENSE", "Copyright 2020\n\nReleased under the MIT License."),
    (2, "a/b/c/x.txt", "plain text"),
    (3, "a/b/COPYING.md", "This work is licensed under the GNU General Public License, version 3."),
    (4, "a/b/d/y.txt", None),
    (5, "a/z.txt", sentence(1, 300) + "\nlicensed under the apache license version 2.0\n" + sentence(2, 300)),
    (6, "other/z.txt", "nothing here"),
    (7, None, "Licensed under CC BY-NC 4.0."),
    (8, None, ""),
    (2, "a/b/c/x.txt", "plain text"),
    (9, "top.txt", "the general license of the public"),
    (10, "ab/q.txt", "words"),
]


def test_own_notice_or_nearest_licence_file(spark):
    files = spark.createDataFrame([(*f, "x") for f in FILES], "doc_id long, path string, text string, license string")
    found = [(r.doc_id, r.license, r.inherited_from) for r in scan_licenses(files).collect()]
    assert sorted(found, key=lambda r: r[0]) == [
        (1, "MIT", None),
        (2, "GPL-3.0", "a/b/COPYING.md"),
        (2, "GPL-3.0", "a/b/COPYING.md"),
        (3, "GPL-3.0", None),
        (4, "GPL-3.0", "a/b/COPYING.md"),
        (5, "Apache-2.0", None),
        (6, None, None),
        (7, "CC-BY-NC-4.0", None),
        (8, None, None),
        (9, None, None),
        (10, None, None),
    ]
    assert scan_licenses(files.limit(0)).count() == 0


def test_similarity_equals_a_plain_cosine(spark):
    """One line per text, so that it is compared as a whole; words are weighted by how few texts hold them."""
    rng = random.Random(5)
    notices = [("A", "licensed under the green terms"), ("B", "free to copy and change"), ("C", "all rights reserved by the maker")]
    vocabulary = " ".join(text for _, text in notices).split() + ["other", "words", "here"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 9))) for _ in range(300)]
    files = spark.createDataFrame([(i, f"{i}.txt", text) for i, text in enumerate(texts)], "doc_id long, path string, text string")
    holding = Counter(word for text in texts for word in set(text.split()))
    known = {word for _, text in notices for word in text.split()}
    weight = lambda word: math.log((2 + len(texts)) / (1 + holding[word])) if word in known else math.log(2 + len(texts))
    vector = lambda text: {word: n * weight(word) for word, n in Counter(text.split()).items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    for r in find_notices(files, notices, 0.5).collect():
        own = vector(texts[r.doc_id])
        cosines = {name: sum(x * vector(text).get(word, 0) for word, x in own.items()) / norm(own) / norm(vector(text)) for name, text in notices}
        best = max(cosines.values())
        assert (r.similarity is None and best < 0.5) or (math.isclose(r.similarity, best) and math.isclose(cosines[r.license], best))


def test_inheritance_equals_a_walk_up_the_folders(spark):
    rng = random.Random(6)
    notice = {"MIT": "Released under the MIT License.", "GPL-3.0": "This work is licensed under the GNU General Public License, version 3."}
    folder = lambda: "/".join(rng.choice("abc") for _ in range(rng.randint(0, 4)))
    held = {folder(): rng.choice(list(notice)) for _ in range(12)}
    files = [(i, f"{where}/LICENSE".lstrip("/"), notice[name]) for i, (where, name) in enumerate(held.items())]
    files += [(100 + i, f"{folder()}/f{i}.txt".lstrip("/"), "plain") for i in range(200)]
    found = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    for i, path, text in files:
        where = path.rpartition("/")[0]
        while where and where not in held:
            where = where.rpartition("/")[0]
        assert found[i] == held.get(where)


BSD = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. one\n2. two\n"
NEITHER = "3. Neither the name of the Example Project nor the names of its contributors may be\nused to endorse or promote products derived from this software without specific\nprior written permission.\n"
GNU = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version.\n"
PERMISSION = next(text for name, text in NOTICES if name == "MIT" and text.startswith("Permission"))
RELATIVES = [
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Copyright 2020 Somebody\n" + GNU.format("General Public License", 2)),
    ("GPL-3.0", "Copyright 2020 Somebody\n" + GNU.format("General Public License", 3)),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nPreamble"),
    ("GPL-1.0-or-later", "This work is licensed under the GNU General Public License."),
    ("LGPL-2.1", GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU.format("Lesser General Public License", 3)),
    ("AGPL-3.0", GNU.format("Affero General Public License", 3)),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + NEITHER),
    ("MIT-0", f"MIT No Attribution\n\n{PERMISSION}"),
    ("MIT", f"MIT License\n\n{PERMISSION}"),
    ("CC-BY-3.0", "Licensed under CC BY 3.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("MPL-1.1", "Licensed under the Mozilla Public License, Version 1.1."),
    ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later"),
    (None, "Licensed under the Apache License, Version 7.0."),
]


def test_relatives_are_told_apart(spark):
    texts = [text for _, text in RELATIVES] + [sentence(k, 50) for k in range(200)]
    files = spark.createDataFrame([(i, f"{i}/file.txt", text) for i, text in enumerate(texts)], "doc_id long, path string, text string")
    found = {r.doc_id: r.license for r in scan_licenses(files).collect()}
    assert [(found[i], text) for i, (_, text) in enumerate(RELATIVES)] == RELATIVES
    assert not any(found[i] for i in range(len(RELATIVES), len(texts)))
