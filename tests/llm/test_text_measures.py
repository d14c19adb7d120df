"""Quality rules against plain Python, and filters that keep all columns."""

import collections
import random
import re

from storagebench.llm.quality_rules import Rules, judge_quality, keep_good
from tests.llm.rows import ODD, documents, sentence


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = collections.Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside), failed


def test_measures_equal_plain_counts(spark):
    rows = ODD + [(20, "a b c d e f a b c d e " * 2), (21, "#a | b\n\n#a | b\n")]
    found = judge_quality(documents(spark, rows)).collect()
    assert [tuple(r)[1:7] for r in found] == [plain(text) for _, text in rows]
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    assert not any(r.kept and r.base_failed for r in found)


def plain_verdict(text, rules):
    """Characters inside repeated n-grams and lines, counted word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    size = max(sum(map(len, words)), 1)
    for n, most in rules.coverage.items():
        runs = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        count = collections.Counter(runs)
        inside = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(n)}
        if sum(len(words[i]) for i in inside) / size > most:
            return False
    lines, again = set(), 0
    for line in text.split("\n"):
        again += sum(map(len, re.findall(r"[^\x20\x09-\x0D]+", line))) if line in lines else 0
        lines.add(line)
    letters = [c for c in text if c.isalpha()]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    upper = sum(c.isupper() for c in letters) / max(len(letters), 1)
    return again / size <= rules.max_line_coverage and symbols / max(len(words), 1) <= rules.max_symbols_per_word and upper <= rules.max_upper_share


def test_verdicts_equal_plain_coverage(spark):
    rng = random.Random(2)
    rows = list(ODD)
    for i in range(300):
        words = sentence(i, rng.randint(10, 80)).split()
        for _ in range(rng.randint(0, 3)):
            a, b = sorted(rng.sample(range(len(words)), 2))
            words[a:a] = words[a : min(b, a + 12)]
        rows.append((100 + i, "".join(w.upper() + rng.choice([" ", " ", " # ", "\n"]) if rng.random() < i / 400 else w + rng.choice(["  ", "\n"]) for w in words)))
    found = judge_quality(documents(spark, rows)).collect()
    wanted = [plain_verdict(text, Rules()) and not plain(text)[5] for _, text in rows]
    assert [r.kept for r in found] == wanted and 50 < sum(wanted) < 250


def test_verdict_by_kind_of_text(spark):
    prose = "It rained all day, so we stayed inside and read the old letters that my aunt had kept in a drawer."
    rows = [
        (1, prose),
        (2, " ".join(w + "%%%" for w in prose.split())),
        (3, prose.upper()),
        (4, "spam eggs " * 30),
        (5, " | ".join(prose.split())),
    ]
    docs = documents(spark, rows)
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [1]
    assert judge_quality(docs.limit(0)).count() == 0


def test_letters_of_all_alphabets_count(spark):
    russian = "Весь день шёл дождь, поэтому мы остались дома и читали старые письма из USA, которые хранила тётя."
    greek = "Έβρεχε όλη μέρα, οπότε μείναμε μέσα και διαβάσαμε τα παλιά γράμματα από τις USA που φύλαγε η θεία."
    arabic = "أمطرت طوال اليوم لذلك بقينا في البيت وقرأنا الرسائل القديمة من USA التي احتفظت بها عمتي"
    gothic = " ".join(chr(0x10330 + i) * 4 for i in range(12)) + " USA"
    rows = [(1, russian), (2, greek), (3, arabic), (4, gothic), (5, russian.upper()), (6, greek.upper())]
    assert [r.doc_id for r in keep_good(documents(spark, rows)).collect()] == [1, 2, 3, 4]
