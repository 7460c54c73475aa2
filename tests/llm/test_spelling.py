"""Spelling variants against comparing every pair of words."""

import random

import pytest

from churnwise.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    words = {"a", "ab", "ba", "aab", "aaaaaaaaa", "aaaaaaaaaa", "x" * 3000, "x" * 2999 + "y"}
    words |= {"".join(rng.choice("abé") for _ in range(rng.randint(1, 8))) for _ in range(400)}
    counts = {w: 10 ** rng.randint(0, 5) for w in words}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = {r.word: r[1:] for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found == {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in words}


def test_words_of_texts(spark):
    texts = ["Straße-STRASSE École école ÉCOLE 1école2", None, "", "kurz langes_LANGES", "École"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert dict(map(tuple, spelling.count_words(docs, min_length=5).collect())) == {"École": 3, "école": 2, "langes": 2}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
