"""Near-duplicates by SimHash: 64-bit fingerprints linked at a small bit distance.

The search follows the generalised pigeonhole principle.  Bits are put in a
chain that keeps correlated ones together, and the chain is cut into parts.
Two fingerprints within ``d`` bits must agree up to ``t_i`` bits in some part
``i`` whenever the sum of ``t_i + 1`` is ``d + 1``.  Dynamic programming over
the chain picks the cuts and the thresholds with the fewest expected probes
and candidates; candidates are then verified on all 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.components import connected_components
from churnwise.llm.text import free_name, map_slices, strings
from churnwise.session import materialise

BITS = 64
HASH_SEED = 42
SALTS = 64


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles, as a signed 64-bit number; 0 without a word."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingle = len(words)
    n, counts = len(words) - shingle + 1, np.zeros(BITS, np.int64)
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(HASH_SEED)), np.uint64, n)
    for at in range(0, n, 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``fp`` of every row; a null text has no word and so fingerprint 0."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [fingerprint(t, shingle) for t in strings(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["id", "fp"])

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), run, f"id {kind}, fp long")


@dataclass(frozen=True)
class Part:
    """Some bits of the fingerprint, and how many of them a candidate may miss."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """Masks of every change of at most ``threshold`` bits of the part."""
        return [_signed(sum(1 << b for b in chosen)) for size in range(self.threshold + 1)
                for chosen in combinations(self.bits, size)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def bit_counts(nodes: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together, over all rows of ``nodes``; the diagonal has the single bits."""
    def run(batches):
        total = np.zeros((BITS, BITS), np.float64)
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 1 << 16):
                raw = values[at:at + (1 << 16)].astype("<i8").view(np.uint8).reshape(-1, 8)
                bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
                total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())],
                                         names=["cell", "n"])

    rows = nodes.select("fp").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")) \
        .toArrow()
    table = np.zeros(BITS * BITS)
    table[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    return table.reshape(BITS, BITS)


def plan_parts(together: np.ndarray, n: int, distance: int) -> list[Part]:
    """Cut the bits into parts and give each a threshold, at the least expected work for ``n`` fingerprints.

    Work is the probes sent plus the candidate pairs expected to agree on a
    part.  The expectation walks along the chain of bits, so agreement of one
    bit depends on agreement of the bit before it.
    """
    share = (together + 0.25) / (max(n, 1) + 1)
    single = np.diag(share)
    spread = np.sqrt(np.maximum(single * (1 - single), 1e-9))
    tie = np.abs((share - np.outer(single, single)) / np.outer(spread, spread))
    np.fill_diagonal(tie, -1)
    chain = [int(np.argmax(tie.max(axis=1)))]
    while len(chain) < BITS:
        rest = [b for b in range(BITS) if b not in chain]
        chain.append(max(rest, key=lambda b: tie[chain[-1], b]))

    agree = single ** 2 + (1 - single) ** 2

    def follow(a: int, b: int) -> tuple[float, float]:
        """Chance that two fingerprints agree on bit b, given that they agree (or not) on bit a."""
        both, only_a, only_b = share[a, b], single[a] - share[a, b], single[b] - share[a, b]
        none = 1 - both - only_a - only_b
        same = (both ** 2 + only_a ** 2 + only_b ** 2 + none ** 2) / agree[a]
        other = 2 * (both * only_b + only_a * none) / max(1 - agree[a], 1e-12)
        return float(np.clip(same, 0, 1)), float(np.clip(other, 0, 1))

    steps = [follow(a, b) for a, b in zip(chain, chain[1:])]
    pairs = n * (n - 1) / 2
    cost = {}
    for start in range(BITS):
        # state[missed][0 or 1]: chance so far, by whether the last bit agreed.
        state = np.zeros((distance + 2, 2))
        state[0, 1], state[1, 0] = agree[chain[start]], 1 - agree[chain[start]]
        for end in range(start + 1, BITS + 1):
            if end > start + 1:
                same, other = steps[end - 2]
                up = state[:, 1] * same + state[:, 0] * other
                down = state.sum(axis=1) - up
                state = np.column_stack([np.append(0, down[:-1]), up])
            for t in range(distance + 1):
                probes = sum(comb(end - start, k) for k in range(t + 1)) + (t > 0)
                cost[start, end, t] = n * probes + pairs * state[:t + 1].sum()

    best = {(0, 0): (0.0, [])}
    for end in range(1, BITS + 1):
        for units in range(1, distance + 2):
            options = [(best[start, units - t - 1][0] + cost[start, end, t],
                        best[start, units - t - 1][1] + [(start, end, t)])
                       for start in range(end) for t in range(units) if (start, units - t - 1) in best]
            if options:
                best[end, units] = min(options)
    return [Part(tuple(sorted(chain[a:b])), t) for a, b, t in best[BITS, distance + 1][1]]


def links(nodes: DataFrame, distance: int = 2, parts: list[Part] | None = None, crowd: int = 32) -> DataFrame:
    """Links that connect all distinct fingerprints (``id``, ``fp``) within ``distance`` bits; columns ``a`` and ``b``.

    A part value that more than ``crowd`` fingerprints share would need every
    pair of them compared.  Its members are linked through common neighbours
    instead (see ``_crowd_links``), so work stays in proportion to the rows
    and no pair within the distance is left unconnected.
    """
    n = nodes.count()
    parts = parts or plan_parts(bit_counts(nodes), n, distance)

    def keys(flips: bool) -> DataFrame:
        wanted = [F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(p.mask)).bitwiseXOR(F.lit(flip))
                           .alias("value")) for k, p in enumerate(parts) for flip in (p.flips() if flips else [0])]
        return nodes.select("id", "fp", F.explode(F.array(*wanted)).alias("k")).select("id", "fp", "k.part", "k.value")

    probes = keys(True)
    sizes = probes.groupBy("part", "value").agg(F.count(F.lit(1)).alias("size"))
    # A crowded value is looked up under several salts, so its members never go to one task.
    crowded = materialise(sizes.where(F.col("size") > crowd).select(
        "part", "value", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))

    def split(rows: DataFrame, how: str) -> DataFrame:
        salted = rows.withColumn("salt", F.pmod(F.xxhash64("fp"), F.lit(SALTS)).cast("int"))
        return salted.join(crowded, ["part", "value", "salt"], how).drop("salt")

    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("other_fp"))) <= distance
    found = split(keys(False), "left_anti") \
        .join(split(probes, "left_anti").select("part", "value", F.col("id").alias("other_id"), F.col("fp").alias("other_fp")),
              ["part", "value"]).where((F.col("fp") < F.col("other_fp")) & close) \
        .select(F.col("id").alias("a"), F.col("other_id").alias("b"))
    members = split(probes, "left_semi").select("id", "fp").distinct()
    return found.union(_crowd_links(members, distance))


def _crowd_links(members: DataFrame, distance: int) -> DataFrame:
    """Connect all members within ``distance`` bits of each other without comparing pairs.

    Two fingerprints at most 2r bits apart share a neighbour at most r bits
    from both, so each member lists its neighbours, and those who list the
    same one are linked to its smallest member.  For an odd distance one side
    may be a bit further away, so sharing only makes a candidate, which is
    verified.  Each neighbour has few possible members, whatever the data.
    """
    reach = (distance + 1) // 2
    around = [_signed(sum(1 << b for b in chosen)) for size in range(reach + 1)
              for chosen in combinations(range(BITS), size)]
    near = members.select("id", "fp", F.explode(F.array(*[F.lit(m) for m in around])).alias("flip")) \
        .select("id", "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"))
    if distance % 2:
        other = near.select("centre", F.col("id").alias("b"), F.col("fp").alias("other_fp"))
        return near.join(other, "centre").where(
            (F.col("id") < F.col("b")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other_fp"))) <= distance)) \
            .select(F.col("id").alias("a"), "b").distinct()
    return near.withColumn("b", F.min("id").over(Window.partitionBy("centre"))).where("id <> b") \
        .select(F.col("id").alias("a"), "b").distinct()


def first_of_groups(rows: DataFrame, distance: int) -> DataFrame:
    """``rows`` (``id``, ``fp``) with ``first``, the smallest id whose fingerprint is reachable over links.

    Equal fingerprints count once in the search, and groups are made of
    fingerprints, so ids may be null or repeat.
    """
    nodes = materialise(rows.groupBy("fp").agg(F.min("id").alias("id")))
    roots = connected_components(links(nodes.select(F.col("fp").alias("id"), "fp"), distance))
    linked = materialise(nodes.join(roots, F.col("fp") == F.col("node")).select("fp", "id", "root"))
    first = linked.groupBy("root").agg(F.min("id").alias("first"))
    known = nodes.join(linked.join(first, "root").select("fp", "first"), "fp", "left") \
        .select(F.col("fp").alias("same_fp"), F.coalesce("first", "id").alias("first"))
    return rows.join(known, F.col("fp") == F.col("same_fp")).drop("same_fp")


def near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Key, ``fp`` and ``component_id`` of every row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest key reachable over links, the row's own
    included; null if no row there has a key.
    """
    rows = materialise(fingerprints(docs, shingle, key, text))
    return first_of_groups(rows, distance).select(F.col("id").alias(key), "fp", F.col("first").alias("component_id"))


def hex_fingerprint(fp: Column) -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def keep_one(docs: DataFrame, distance: int = 2, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest key; columns unchanged.

    Groups are told by text alone.  Different texts both stay though they share
    a key, and of copies one stays whether they have keys or not.
    """
    mark, twin, row = (free_name(docs, name) for name in ("row_mark", "row_twin", "row_order"))
    marks = [F.xxhash64(key, text), F.xxhash64(text, F.lit(0), key)]
    marked = docs.select(F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), marks[0].alias("mark"),
                                  marks[1].alias("twin")).alias(row), F.col(text).alias(text))
    rows = materialise(fingerprints(marked, shingle, row, text))
    chosen = first_of_groups(rows, distance).where(F.col("id") == F.col("first")) \
        .select(F.col("id.mark").alias(mark), F.col("id.twin").alias(twin))
    return docs.withColumn(mark, marks[0]).withColumn(twin, marks[1]).join(chosen, [mark, twin], "left_semi") \
        .dropDuplicates([mark, twin]).select(*docs.columns)
