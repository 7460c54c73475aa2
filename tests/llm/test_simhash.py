import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from churnwise.llm import simhash
from churnwise.llm.components import connected_components


def groups(ids, pairs):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_fingerprint_matches_its_definition():
    for text in ["", "  ", "One", "one TWO", "É one two one two one two", "a b\x1cc d\x0be f g " * 9]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
        assert simhash.fingerprint(text) % (1 << 64) == wanted


@pytest.mark.parametrize("crowd", [0, 4, 10_000])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_exactly_the_near_fingerprints(spark, distance, crowd):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(60)}
    for centre in [rng.getrandbits(64) for _ in range(6)] + [0]:
        for _ in range(25):
            value = centre
            for _ in range(rng.randrange(6)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    nodes = spark.createDataFrame([(i, simhash._signed(v)) for i, v in enumerate(values)], "id long, fp long")
    near = [(i, j) for j in range(len(values)) for i in range(j) if (values[i] ^ values[j]).bit_count() <= distance]
    found = simhash.links(nodes, distance, crowd=crowd)
    assert {(min(r), max(r)) for r in found.collect()} <= set(near)
    roots = {r.node: r.root for r in connected_components(found).collect()}
    assert {i: roots.get(i, i) for i in range(len(values))} == groups(range(len(values)), near)


def test_unequal_thresholds_lose_nothing(spark):
    parts = [simhash.Part(tuple(range(20)), 0), simhash.Part(tuple(range(20, 64)), 1)]
    values = [0, 0b11, 1 | 1 << 40, 1 << 40 | 1 << 50, 0b111]
    nodes = spark.createDataFrame(list(enumerate(values)), "id long, fp long")
    near = {(i, j) for j in range(5) for i in range(j) if (values[i] ^ values[j]).bit_count() <= 2}
    assert {(min(r), max(r)) for r in simhash.links(nodes, 2, parts).collect()} == near


def test_planned_parts_cover_all_bits(spark):
    nodes = spark.createDataFrame([(simhash._signed(random.Random(i).getrandbits(64)),) for i in range(500)], "fp long")
    together = simhash.bit_counts(nodes)
    for distance in (0, 1, 2, 4):
        parts = simhash.plan_parts(together, 500, distance)
        assert sorted(b for p in parts for b in p.bits) == list(range(64))
        assert sum(p.threshold + 1 for p in parts) == distance + 1


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(1, 1), (3, 2), (2, 3)]
    rng.shuffle(pairs)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    wanted = groups({i for p in pairs for i in p}, pairs)
    assert {i: found.get(i, i) for i in wanted} == wanted


def test_one_document_of_each_group_stays(spark):
    text = " ".join(str(i) for i in range(400))
    rows = [(5, text, "a"), (3, text, "b"), (9, text + " end", "c"), (4, "something else here", "d"), (4, "something else here", "d"),
            (None, text, "e"), (11, None, "f"), (12, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first_of_group string")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 11]
    assert simhash.near_duplicates(docs).where(F.col("doc_id") == 9).first().component_id == 3
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_texts_decide_not_keys(spark):
    one, two, three = (" ".join(str(i * k) for i in range(300)) for k in (1, 7, 11))
    rows = [(1, one), (1, two), (2, two), (None, three), (None, three), (3, one), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text or "") for r in simhash.keep_one(docs).collect())
    assert kept == sorted([(1, one), (1, two), (0, three), (4, "")])
