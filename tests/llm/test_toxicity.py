"""Toxicity scores: held-out accuracy on made-up texts, single updates, and odd rows."""

import random

import numpy as np
import pytest

from churnwise.llm import toxicity

WORDS = [f"word{i}" for i in range(300)]


def made_up_texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Random words; toxic texts hold two made-up insults, or a pair of words that is harmless in other places."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = rng.choices(WORDS, k=rng.randint(20, 60)), int(rng.random() < 0.3)
        spot = rng.randrange(len(words))
        if toxic:
            words[spot:spot] = rng.choice([["snerk", "blarg"], ["blarg", "word1", "snerk"], ["drop", "dead"]])
        elif rng.random() < 0.5:
            words[spot:spot] = [rng.choice(["drop", "dead"])]
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts(spark):
    rows = spark.createDataFrame(made_up_texts(1200, 1), "doc_id long, text string, toxic int")
    model = toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    assert len(model.slots) < 1000
    fresh = spark.createDataFrame(made_up_texts(400, 2), "doc_id long, text string, toxic int")
    scored = toxicity.score(fresh, model).collect()
    assert np.mean([(r.toxicity >= 0.3) == r.toxic for r in scored]) > 0.97


def test_one_update_by_hand():
    s = toxicity.Ftrl(alpha=0.5, beta=1.0, l1=0.2, l2=0.0)
    z, n = np.zeros((2, 4))
    toxicity.learn([(1.0, np.array([1]))], z, n, s)
    assert z.tolist() == [0, -0.5, 0, -0.5] and n.tolist() == [0, 0.25, 0, 0.25]
    assert toxicity.weights_of(z, n, s) == pytest.approx([0, 0.3 / 3, 0, 0.3 / 3])


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = " ".join(random.Random(0).choices(WORDS, k=500))
    whole = toxicity.features(text, toxicity.WordCodes())
    monkeypatch.setattr(toxicity, "PIECE", 7)
    assert toxicity.features(text, toxicity.WordCodes()).tolist() == whole.tolist()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "snerk", None)], "doc_id long, text string, toxicity_note string")
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, no_labels)).collect()
    assert [r.toxicity for r in scored] == [0.5] * 3 and [r.toxicity_note for r in scored] == ["a", "b", None]
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), no_labels)).count() == 0
