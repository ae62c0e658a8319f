"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from cohortlab.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter makes b of a."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts):
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in close.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = top if top and counts[top] >= 10 * counts[word] else None
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n, len(close[word]), counts.get(form[word])


def test_forms_equal_plain_comparison(spark):
    draw = random.Random(6)
    words = ["".join(draw.choice("abé×") for _ in range(draw.randint(3, 6))) for _ in range(400)]
    words += ["k" * n for n in (62, 63, 64, 65, 70)] + ["k" * 30 + "l" + "k" * 33]
    counts = {w: draw.choice([2, 3, 20, 25, 200, 2500]) for w in words}
    rows = spark.createDataFrame([*counts.items()], "word string, n long")
    assert {tuple(r) for r in spelling.word_forms(rows).collect()} == set(plain(counts))


def test_false_positives_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 2)
    counts = {f"{a}{b}{c}": 10 ** "xyz".index(a) for a in "xyz" for b in "xyz" for c in "xyzé"}
    rows = spark.createDataFrame([*counts.items()], "word string, n long")
    assert {tuple(r) for r in spelling.word_forms(rows).collect()} == set(plain(counts))


def test_counted_words(spark):
    texts = [None, "", "Abcdefg ABCDEFG abcdef", "ÀÉÎÕÜßÿ ÀÉÎÕÜßÿ àéîõüßÿ", "x" * 5000 + " " + "x" * 5000,
             "abcdefgh1abcdefgh", "only_once_seenwords Straße"]
    docs = spark.createDataFrame([(None, t, 1) for t in texts], "doc_id long, text string, n long")
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    words = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(
        {c: c + 32 for c in range(65, 91)})) if len(w) >= 7)
    assert found == {w: n for w, n in words.items() if n >= 2}
    assert spelling.word_forms(spelling.count_words(docs.limit(0))).count() == 0
    assert len(spelling.word_forms(spelling.count_words(docs)).collect()) == len(found)
