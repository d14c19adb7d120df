"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

WORDS = "the of and to in river stone light paper winter train garden window music letter".split()


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


#: Null and empty texts, a null and a repeated doc_id, repeated rows, a very long text and odd white space.
ODD = [
    (1, None),
    (2, ""),
    (None, "one two three four five"),
    (3, "one two three four five"),
    (3, "one two three four five"),
    (4, " \t\n\x0b\x0c\r\n"),
    (5, "A b\x1cc\xa0d é.É. ß\n" * 3),
    (6, sentence(1, 30_000)),
    (7, sentence(2, 60) + "\n" + sentence(3, 60)),
    (8, "x\n" + sentence(2, 60) + "\n" + sentence(3, 60)),
    (9, sentence(2, 60)),
    (10, "z" * 5000),
]


def documents(spark, rows=ODD):
    """Documents with further columns, named like some that the operators make."""
    data = [(i, text, "src", "1", 2.0) for i, text in rows]
    return spark.createDataFrame(data, "doc_id long, text string, source string, kept string, length double")
