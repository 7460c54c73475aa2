import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnwise.llm import packing


def lay_out(counts, capacity):
    """Place every single piece as the blocks say and return the pieces of each sequence."""
    blocks, sequences = packing.plan_sequences(counts, capacity), {}
    for length, n in counts.items():
        own = blocks[blocks[:, 0] == length]
        for rank in range(n):
            _, first_rank, first, fit, offset = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
            turn = rank - first_rank
            sequences.setdefault(first + turn // fit, []).append((offset + turn % fit * length, length))
    return sequences


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30), max_size=12))
def test_plan_equals_best_fit_piece_by_piece(counts):
    sequences = lay_out(counts, 24)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 24
    room = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [r for r in room if r >= length]
            if fitting:
                room.remove(min(fitting))
            room.append((min(fitting) if fitting else 24) - length)
    assert len(sequences) == len(room)


def test_huge_counts_plan_at_once():
    blocks = packing.plan_sequences({n: 10 ** 9 + n for n in range(1, 1025)}, 1024)
    assert len(blocks) < 20_000


@pytest.fixture(scope="module")
def found(spark):
    texts = {1: "Hello world, it's a test.", 2: None, 3: "", 4: "wörter und " * 900, 5: "a<|endoftext|>b  \n\n c", 6: "x" * 5000,
             7: "日本語 \U0001f600" * 200, 8: "a" + "\n" * 1_200_000 + "word"}
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()] + [(1, texts[1], 0)], "doc_id long, text string, length int")
    return texts, docs, packing.pack(docs, packing.read_ranks(), capacity=128, keep_ids=True).collect()


def test_tokens_equal_the_tokenizer_file(found):
    texts, _, rows = found
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for key, text in texts.items():
        pieces = sorted({(r.piece, r.start, r.length, tuple(r.ids), r.ids_crc32) for r in rows if r.doc_id == key})
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [i for p in pieces for i in p[3]] == ids
        assert all(p[2] == 128 for p in pieces[1:]) and [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(zlib.crc32(np.array(p[3], "<u4").tobytes()) == p[4] and ids[p[1]:p[1] + p[2]] == list(p[3]) for p in pieces)


def test_very_long_white_space():
    tokenizer, ranks = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), packing.read_ranks()
    n = 1_200_000
    for text in (" " * n + "word", "a" + "\n" * n + "word", "a \x1c" + " \n" * n + "<|endoftext|>b", "a" + "\u3000" * n,
                 " " * n + "1" + "\t" * n + " it's"):
        assert packing.encode(ranks, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_sequences_have_no_gaps(found, spark):
    _, docs, rows = found
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 128
    assert packing.pack(docs.limit(0), packing.read_ranks()).count() == 0
