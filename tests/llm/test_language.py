import random

import pytest

import corpus_pipeline
from churnwise.llm import language

# Invented syllables stand in for languages.
SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["eau", "oux", "que"], "dd": ["cion", "ado", "ll"]}


def text(lang, words, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text(lang, 60, i), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    rows += [(None, None, "aa"), (900, "no language", None), (0, rows[0][1], "aa")]
    return language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_texts(spark, model):
    rows = [(i, text(lang, 30, i + 1000), lang) for i, lang in enumerate(list(SYLLABLES) * 10)]
    found = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in rows}
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(model):
    mixed = text("aa", 300, 1) + " " + text("bb", 300, 1)
    names, score, _, letters = language.predict(model, ["", "12 34 !!", "é", text("cc", 200_000, 1), mixed])
    assert names[:2] == ["und", "und"] and score[0] == 0 and letters[1] == 0
    assert names[2] in SYLLABLES and names[3] == "cc" and names[4] in ("aa", "bb")


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 5, 7, 12, 40):
        codes = language.codebook(n)
        distances = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(distances) >= (2 ** (n - 2) if n <= 7 else codes.shape[1] / 5)


def test_only_texts_without_a_known_language_are_dropped(spark, model):
    docs = spark.createDataFrame([(1, text("aa", 50, 5), 1), (2, "12345", 2), (3, None, 3), (1, text("aa", 50, 5), 1)],
                                 "doc_id long, text string, score int")
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1, 1]


def test_long_texts_in_an_untaught_language_are_dropped(spark):
    # Invented syllables of a language without labels; it looks most like "dd".
    rng = random.Random(3)
    other = lambda: " ".join("".join(rng.choices(["szcz", "ado", "wych", "prze"], k=3)) for _ in range(60))
    rows = [(i, text(lang, 60, i), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    rows += [(100 + i, text(lang, 60, 100 + i), None) for i, lang in enumerate(list(SYLLABLES) * 5)]
    rows += [(200 + i, other(), None) for i in range(5)] + [(300, "Ωμέγα και άλφα " * 40, None), (301, "szcz", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert not kept & {*range(200, 205), 300} and 301 in kept
    assert kept >= {*range(80), *range(100, 120)}


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.fit(docs)).first().lang_pred == "und"
    assert language.identify(docs.limit(0), language.fit(docs.limit(0))).count() == 0
