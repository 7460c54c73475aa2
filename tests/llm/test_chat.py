import random
from itertools import product

import numpy as np

from churnwise.llm import chat

COSTS = chat.Costs()


def cheapest(roles):
    """Cost of the best repair, by trying every choice for every turn."""
    best = np.inf
    for states in product(range(1, 4), repeat=len(roles)):
        total, before = 0.0, 0
        for role, after in zip(roles, states):
            total += min((s.cost for s in chat.steps(role, before, COSTS) if s.after == after), default=np.inf)
            before = after
        if before >= 2:
            best = min(best, total)
    return best


def test_dynamic_programming_finds_the_cheapest_repair():
    rng = random.Random(6)
    for _ in range(60):
        roles = rng.choices(["user", "assistant", "system", None, "tool"], k=rng.randrange(1, 7))
        cost, _ = chat.walk(roles, chat.only(0), COSTS)
        assert min(cost[2:]) == cheapest(roles)


def test_chats_are_legal_and_whole_whatever_the_chunks(spark):
    rng = random.Random(8)
    # Invented turns with missing, unknown and repeated roles.
    rows = [(c if c else None, t if rng.random() > 0.05 else None, rng.choice(["user", "assistant", "system", None, "bot"]),
             None if rng.random() < 0.1 else f"c{c}t{t} <|im_end|>", 0) for c in range(12) for t in range(rng.randrange(1, 40))]
    rows += rows[5:8]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    chats = []
    for size in (3, 1000):
        found = chat.format_chats(frame, chunk_turns=size).collect()
        assert len(found) == len(rows)
        texts = {}
        for r in sorted(found, key=lambda r: (r.conv_id or 0, tuple(r.position))):
            texts[r.conv_id] = texts.get(r.conv_id, "") + r.rendered
        chats.append(texts)
    assert chats[0].keys() == chats[1].keys()
    for texts in chats:
        for text in texts.values():
            turns = [t.split("\n", 1)[0] for t in text.split("<|im_start|>")[1:]]
            assert text.count("<|im_end|>\n") == len(turns) and text.endswith("<|im_end|>\n")
            state = "start"
            for role in turns:
                assert role in chat.LEGAL[state]
                state = role
    assert chat.format_chats(frame.limit(0)).count() == 0


def test_no_chunk_is_larger_than_asked_for(spark):
    # Invented turns: no conversation, repeated, missing and far apart numbers.
    rows = [(None, k % 3, ("user", "assistant", None)[k % 2], f"n{k}") for k in range(100)]
    rows += [(1, None, "user", f"m{k}") for k in range(50)] + [(2, 10 ** 6 * (k - 5), "user", f"s{k}") for k in range(50)]
    rows += [(3, 4, "user", "again")] * 30
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat.format_chats(frame, chunk_turns=7).collect()
    assert len(found) == len(rows)
    for conv, n in ((None, 100), (1, 50), (2, 50), (3, 30)):
        own = sorted((r for r in found if r.conv_id == conv), key=lambda r: tuple(r.position))
        assert [tuple(r.position) for r in own] == [divmod(k, 7) for k in range(n)]
        order = [(r.turn is None, r.turn or 0, r.role or "") for r in own]
        assert order == sorted(order)


def test_legal_chats_stay_as_they_are(spark):
    frame = spark.createDataFrame([("a", 0, "system", "s"), ("a", 1, "user", "u"), ("a", 2, "assistant", "v")],
                                  "conv_id string, turn int, role string, text string")
    rows = sorted(chat.format_chats(frame).collect(), key=lambda r: r.turn)
    assert "".join(r.rendered for r in rows) == ("<|im_start|>system\ns<|im_end|>\n<|im_start|>user\nu<|im_end|>\n"
                                                 "<|im_start|>assistant\nv<|im_end|>\n")
