"""Prefix trie of conversations against a plain dictionary of openings."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from churnwise.llm import prefixes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    rows = []
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node],
                     sum(not children[n] for n in under),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def in_order(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: r[:2])


# Made-up turns.
TURNS = [("user", "hé"), ("user", ""), ("assistant", "yes"), ("", "yes")]


@pytest.mark.parametrize("per_shard, cells", [(1000, 1 << 20), (9, 1 << 20), (30, 40)])
def test_trie_equals_a_plain_one(spark, per_shard, cells):
    rng = random.Random(per_shard)
    conversations = {c: [rng.choice(TURNS) for _ in range(rng.randint(1, 6))] for c in range(60)}
    conversations |= {c: conversations[0] for c in range(100, 140)}
    conversations[7] = conversations[0] + [TURNS[c % 4] for c in range(90)]
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], "conv_id long, turn int, role string, text string")
    coded = prefixes.code_turns(frame)
    assert in_order(prefixes.prefix_trie(coded, per_shard, cells).select(COLUMNS).collect()) == in_order(expected(conversations))


def test_conversations_without_turns(spark):
    schema = "conv_id long, ids array<long>, sizes array<long>"
    assert prefixes.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    root, = prefixes.prefix_trie(spark.createDataFrame([(5, [], []), (3, [], [])], schema)).select(COLUMNS).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())


def test_order_of_turns(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, "user", "b")]
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    sorted_ = spark.createDataFrame([(1, i, "user", t) for i, t in enumerate("abc")], given.schema)
    assert prefixes.code_turns(given).collect() == prefixes.code_turns(sorted_).collect()
