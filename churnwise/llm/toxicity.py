"""Toxicity scores by logistic regression over hashed words, word pairs and skip-pairs.

The weights are learned online with FTRL-proximal (McMahan et al., 2013):
every feature has its own learning rate, and the L1 penalty keeps a weight at
zero until there is clear evidence for it.  What remains is small enough to
travel with the tasks.  Learning takes one row after the other, so it reads a
bounded number of labelled rows, coded in parallel and streamed through one task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import SLICE_ROWS, strings
from churnwise.session import materialise

TABLE_BITS = 20
WORD = re.compile(r"\w+")
# Words read at once; longer texts are hashed piece by piece.
PIECE = 1 << 16


@dataclass(frozen=True)
class ToxicityModel:
    """Weights that are not zero, by slot of the feature table in ascending order, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class Ftrl:
    """Learning rate and its offset, L1 and L2 penalties, and passes over the labelled rows."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1
    epochs: int = 6


class WordCodes(dict):
    """CRC-32 of words, remembered for the words met last."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = code = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return code


def features(text: str, codes: WordCodes) -> np.ndarray:
    """Distinct table slots of the text's lower-cased words, pairs of neighbours, and pairs with one word between."""
    found, before = [], []
    words = (m.group() for m in WORD.finditer(text.lower())) if len(text) > PIECE else iter(WORD.findall(text.lower()))
    while True:
        piece = before + [codes[w] for _, w in zip(range(PIECE), words)]
        if len(piece) == len(before):
            break
        w = np.array(piece, np.uint64)
        grams = np.concatenate((w[len(before):], w[:-1] * np.uint64(0x9E3779B97F4A7C15) + w[1:],
                                w[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + w[2:] + np.uint64(1)))
        grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(np.unique(grams >> np.uint64(64 - TABLE_BITS)))
        before = piece[-2:]
    return np.unique(np.concatenate(found)).astype(np.int64) if found else np.zeros(0, np.int64)


def weights_of(z: np.ndarray, n: np.ndarray, s: Ftrl) -> np.ndarray:
    """Weights that the state (z, n) stands for; zero where z is within the L1 penalty."""
    return np.where(np.abs(z) <= s.l1, 0.0, (np.sign(z) * s.l1 - z) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))


def learn(rows: Iterator[tuple[float, np.ndarray]], z: np.ndarray, n: np.ndarray, s: Ftrl) -> None:
    """One pass over (label, slots) in order, updating the state in place; its last slot is the intercept."""
    for label, slots in rows:
        slots = np.append(slots, len(z) - 1)
        w = weights_of(z[slots], n[slots], s)
        gradient = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n_new = n[slots] + gradient ** 2
        z[slots] += gradient - (np.sqrt(n_new) - np.sqrt(n[slots])) / s.alpha * w
        n[slots] = n_new


def fit(docs: DataFrame, labels: DataFrame, settings: Ftrl = Ftrl(), max_documents: int = 20_000, key: str = "doc_id",
        label: str = "toxic") -> ToxicityModel:
    """Learn from the ``docs`` that ``labels`` marks 0 or 1: at most about ``max_documents`` of them.

    Above that bound rows are chosen by a hash of ``key``.  A key labelled
    twice counts as toxic if one label says so.  Null texts count as empty;
    without labelled rows every text scores one half.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("double").alias("y"))
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(key, F.col("text")).join(F.broadcast(chosen), key).select("y", "text", F.xxhash64("text", "y").alias("order"))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            slots = [features(t, codes) for t in strings(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("y"), batch.column("order"), pa.array(slots, pa.list_(pa.int32()))],
                                             ["y", "order", "slots"])

    coded = materialise(texts.mapInArrow(code, "y double, order long, slots array<int>").repartition(1).sortWithinPartitions("order"))
    size = (1 << TABLE_BITS) + 1
    z, n = np.zeros((2, size))
    for _ in range(settings.epochs):
        used = np.flatnonzero(n)
        state = docs.sparkSession.sparkContext.broadcast((used, z[used], n[used]))

        def epoch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, *known = state.value
            z1, n1 = np.zeros((2, size))
            z1[at], n1[at] = known
            for batch in batches:
                slots = batch.column("slots")
                learn(((y, slots[i].values.to_numpy()) for i, y in enumerate(batch.column("y").to_pylist())), z1, n1, settings)
            at = np.flatnonzero(n1)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(z1[at]), pa.array(n1[at])], ["slot", "z", "n"])

        learned = coded.mapInArrow(epoch, "slot long, z double, n double").toArrow()
        slots = learned.column("slot").to_numpy()
        z[slots], n[slots] = learned.column("z").to_numpy(), learned.column("n").to_numpy()
        state.unpersist()
    w = weights_of(z, n, settings)
    used = np.flatnonzero(w[:-1])
    return ToxicityModel(used, w[used], float(w[-1]))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that a text is toxic; a null text counts as empty."""
    shipped = docs.sparkSession.sparkContext.broadcast((model.slots, model.weights, model.intercept))
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, weights, intercept = shipped.value
        table, codes = np.zeros(1 << TABLE_BITS), WordCodes()
        table[slots] = weights
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS)
                margin = np.array([intercept + table[features(t, codes)].sum() for t in strings(rows.column(text))])
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in kept], pa.array(1.0 / (1.0 + np.exp(-np.clip(margin, -35, 35))))],
                                                 [*kept, "toxicity"])

    schema = docs.select(*kept).schema.add("toxicity", "double")
    return docs.mapInArrow(run, schema)
