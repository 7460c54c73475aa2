import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from churnwise.llm import fingerprints as fp


def by_hand(text, gram, window):
    gram = min(gram, len(text))
    if not text:
        return []
    hashes = [int(fp.gram_hashes(np.array([ord(c) for c in text[i:i + gram]], np.uint32), gram)[0])
              for i in range(len(text) - gram + 1)]
    window, kept = min(window, len(hashes)), []
    for i in range(len(hashes) - window + 1):
        least = min(hashes[i:i + window])
        place = max(j for j in range(i, i + window) if hashes[j] == least)
        if not kept or kept[-1][1] != place:
            kept.append((least, place))
    return kept


@settings(max_examples=60, deadline=None)
@given(st.text("abé日 ", max_size=120), st.integers(1, 9), st.integers(1, 9), st.sampled_from([7, 1 << 20]))
def test_winnowing_matches_the_definition(text, gram, window, block):
    hashes, places = fp.winnow(text, gram, window, block)
    assert list(zip(hashes.tolist(), places.tolist())) == by_hand(text, gram, window)


def test_a_long_shared_passage_is_always_matched():
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    for _ in range(50):
        shared = word(24 + 32 - 1)
        a, b = (fp.winnow(word(rng.randrange(200)) + shared + word(rng.randrange(200)))[0] for _ in range(2))
        assert set(a.tolist()) & set(b.tolist())


def test_rows_meet_their_next_text(spark):
    texts = {k: "".join(random.Random(k).choice("abcde ") for _ in range(k * 7 % 400)) for k in range(90)}
    texts[40] = texts[41] = "the same text " * 30
    rows = [(k, t or None, "x") for k, t in texts.items()]
    random.Random(1).shuffle(rows)
    # A row without an id, and a column whose name the operator uses itself.
    found = fp.fingerprint_with_next(spark.createDataFrame(rows + [(None, "no id", "x")], "doc_id long, text string, place string"),
                                     partitions=7).collect()
    assert len(found) == 91
    for r in found:
        following = texts[(r.doc_id + 1) % 90] if r.doc_id is not None else ""
        text = texts[r.doc_id] if r.doc_id is not None else "no id"
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == fp.as_text(*fp.winnow(text)) and r.n_chars == len(text)
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert next(r for r in found if r.doc_id == 40).near_next == 1


def test_empty_table_and_single_row(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fp.fingerprint_with_next(empty).count() == 0
    one = fp.fingerprint_with_next(spark.createDataFrame([(5, "abcd")], "doc_id long, text string")).first()
    assert one.near_next == 1 and one.edited_sha256 == hashlib.sha256(b"abab").hexdigest()
