import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from churnwise.llm import rules


@settings(max_examples=150, deadline=None)
@given(st.text("ab é#*\n\t\x0b\x1c\x85", max_size=60))
def test_statistics_match_their_definitions(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    assert rules.statistics(text)[:5] == (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_rules_find_planted_thresholds():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    bad = ((x[:, 0] > 0.8) & (x[:, 1] <= 0.5)) | (x[:, 2] > 0.9)
    found = rules.learn(x[:2000], bad[:2000], ("a", "b", "c"))
    hit = np.zeros(1000, bool)
    for rule in found.rules:
        hit |= rules._covered(list(rule), x[2000:], ("a", "b", "c"))
    assert (hit == bad[2000:]).mean() > 0.97
    assert (hit & ~bad[2000:]).sum() <= 10


def test_one_kind_of_label_keeps_everything():
    assert rules.learn(np.ones((50, 1)), np.ones(50, bool), ("a",)).rules == ()
    assert rules.learn(np.zeros((0, 1)), np.zeros(0, bool), ("a",)).rules == ()


def test_learned_verdicts(spark):
    rng = random.Random(4)
    # Invented documents: every third one is full of symbols.
    word = lambda junk: "".join(rng.choices("abcdefgh", k=5)) + "***" * junk
    rows = [(i, " ".join(word(i % 3 == 0) for _ in range(60 + i % 40)), i) for i in range(240)]
    rows += [(1000, None, 0), (1001, "too short", 0), (1002, "again and again " * 40, 0), (1, rows[1][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality_statistics int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 160)] + [(5000, 1), (None, 0), (3, None)],
                                   "doc_id long, quality int")
    found = rules.fit(docs, labels)
    assert 1 <= len(found.rules) <= 3
    judged = {r.doc_id: r for r in rules.judge(docs, found).collect()}
    assert all(judged[i].kept == (i % 3 > 0) for i in range(240))
    assert all(judged[i].base_failed and not judged[i].kept for i in (1000, 1001, 1002))
    kept = rules.keep_good(docs, found)
    assert kept.columns == docs.columns and kept.count() == 161
    assert rules.keep_good(docs.limit(0), found).count() == 0
