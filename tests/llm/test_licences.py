import random

from churnwise.llm import licences

FILLER = "the software is a work of some kind and this text says all there is to say by way of example".split()


def scan(text, notices=licences.PHRASES + licences.NOTICES):
    return licences.LicenceIndex(notices, {}, 100).scan(list(licences.clean_words(text)))


def test_exact_phrases_at_every_place():
    rng = random.Random(2)
    parts = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "x"]
    phrases = {n.label: tuple(n.text.split()) for n in licences.PHRASES}
    for _ in range(300):
        words = rng.choices(parts, k=rng.randrange(30))
        wanted = sorted((i, label) for label, p in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p)
        assert sorted((m.start, m.label) for m in scan(" ".join(words), licences.PHRASES)) == wanted


def test_notices_in_running_text_and_with_small_changes():
    rng = random.Random(1)
    for notice in licences.NOTICES:
        before, after = rng.choices(FILLER, k=50), rng.choices(FILLER, k=50)
        words = list(licences.clean_words(notice.text))
        found = scan(" ".join([*before, *(w.decode() for w in words), *after]))
        assert notice.label in {m.label for m in found}, notice.label
    found = scan("Permission is hereby granted, free of charge, to any person getting one copy of this software and the associated "
                 "documentation files, to deal in the Software without restriction")
    assert "mit" in {m.label for m in found}


def test_a_missing_phrase_is_no_licence():
    assert not scan("Licensed under the old Apache terms, see the file License for version 2.0")
    assert not scan(" ".join(FILLER * 20))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "ALL Rights, reserved. CC-BY", "c"), (3, "ALL Rights, reserved. CC-BY", "c")],
                                 "doc_id long, text string, matches string")
    found = licences.scan_licences(docs).collect()
    assert sorted((r.doc_id, r.n_words, len(r.matches)) for r in found) == [(1, 0, 0), (2, 0, 0), (3, 5, 2), (3, 5, 2)]
    assert licences.scan_licences(docs.limit(0)).count() == 0
