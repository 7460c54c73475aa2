"""Language identification with error-correcting output codes.

Each language gets a codeword of +1/-1 bits.  One binary classifier per bit
scores a text by the log-odds of its character trigrams; decoding compares
the bit scores with every codeword, weighting each bit by how well it
separates that language, and picks the nearest.  A text whose two nearest
codewords are almost equally far is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import SLICE_ROWS, character_blocks, letter_table, strings

UNKNOWN = "und"
TABLE_BITS = 15
# Letters from which on a text is long enough to be rejected for its language.
SURE_LETTERS = 200


@dataclass(frozen=True)
class LanguageModel:
    """Codewords and trigram weights; small (a few MB), so it travels with the tasks."""

    languages: tuple[str, ...]
    codewords: np.ndarray     # languages x bits, +1 or -1
    trust: np.ndarray         # languages x bits, rows sum to 1
    weights: np.ndarray       # trigram table (last row: no trigram) x bits
    ambiguity: float          # distance gap below which a text is ambiguous
    seen: np.ndarray | None = None            # trigram counts, languages x table, if floors were learned
    floors: dict[str, float] | None = None    # familiarity below which a text is in no taught language


def codebook(n: int, seed: int = 7) -> np.ndarray:
    """Codewords for ``n`` languages: every distinct split of them while that is short, else seeded random bits.

    Of 100 random drafts the one whose closest two codewords differ most is taken.
    """
    if n <= 7:
        splits = range(1, 2 ** (n - 1))
        return np.array([[1 if row == 0 or not (s >> (row - 1)) & 1 else -1 for s in splits] for row in range(n)],
                        np.float32).reshape(n, len(splits))
    rng = np.random.default_rng(seed)
    drafts = [rng.choice(np.array([-1, 1], np.float32), (n, int(np.ceil(10 * np.log2(n))))) for _ in range(100)]
    return max(drafts, key=lambda d: -np.max(d @ d.T - 4 * d.shape[1] * np.eye(n)))


def trigrams(points: np.ndarray) -> np.ndarray:
    """Table row of the trigram around each inner character; the row past the table where that is no letter."""
    letter = letter_table()[points]
    chars = np.where(letter, points, np.uint32(32))
    h = chars[:-2] * np.uint32(0x9E3779B1) ^ chars[1:-1] * np.uint32(0x85EBCA77) ^ chars[2:] * np.uint32(0xC2B2AE3D)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return np.where(letter[1:-1], h >> np.uint32(32 - TABLE_BITS), np.uint32(1 << TABLE_BITS)).astype(np.int64)


def fit(docs: DataFrame, max_documents: int = 20_000, text: str = "text", lang: str = "lang",
        order: str = "doc_id", ambiguity: float = 0.02, floors: bool = False) -> LanguageModel:
    """Learn from the labelled rows of ``docs``: at most about ``max_documents`` of each language.

    Above that bound rows are chosen by a hash of ``order``, which is no
    input of a prediction.  Rows without text or language are ignored; with
    no labelled row at all the model answers ``und`` to everything.  With
    ``floors`` the texts are read once more, to learn how familiar a text in
    one of the languages looks at least.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(order).alias("id")) \
        .where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    slots = 1_000_000
    share = F.lit(slots)
    for name, count in sizes.items():
        if count > max_documents:
            share = F.when(F.col("lang") == name, int(slots * max_documents / count)).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(slots)) < share).select("lang", "text")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for name in set(langs):
                table = counts.setdefault(name, np.zeros((1 << TABLE_BITS) + 1, np.int64))
                for points, _, _ in character_blocks(t.lower() for t, l in zip(texts, langs) if l == name):
                    table += np.bincount(trigrams(points), minlength=len(table))
        for name, table in counts.items():
            rows = np.flatnonzero(table[:-1])
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(rows), pa.string()),
                                              "gram": pa.array(rows, pa.int64()), "n": pa.array(table[rows])})

    counted = chosen.mapInArrow(count_trigrams, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = tuple(sorted(set(counted.column("lang").to_pylist())))
    seen = np.zeros((len(names), 1 << TABLE_BITS))
    place = {name: k for k, name in enumerate(names)}
    rows = np.array([place[x] for x in counted.column("lang").to_pylist()], np.int64)
    seen[rows, counted.column("gram").to_numpy()] = counted.column("n").to_numpy()
    model = from_counts(names, seen, ambiguity)
    return replace(model, seen=seen, floors=familiarity_floors(chosen, names, seen)) if floors else model


def familiarity(seen: np.ndarray, text: str, counted: bool = False) -> tuple[float, int]:
    """Mean log share that the trigrams of ``text`` have in a language's counts ``seen``, and the number of letters.

    A text that was ``counted`` there itself is taken out first, so that it is
    judged like a new one.
    """
    own = np.zeros(len(seen) + 1, np.int64)
    for points, _, _ in character_blocks([text.lower()]):
        own += np.bincount(trigrams(points), minlength=len(own))
    rows = np.flatnonzero(own[:-1])
    own, letters = own[rows], int(own[:-1].sum())
    share = (seen[rows] - counted * own + 0.5) / (seen.sum() - counted * letters + 0.5 * len(seen))
    return float(own @ np.log(share)) / max(letters, 1), letters


def familiarity_floors(labelled: DataFrame, names: tuple[str, ...], seen: np.ndarray, slack: float = 0.5) -> dict[str, float]:
    """For each language ``slack`` less than the familiarity that 999 in 1,000 of its ``labelled`` texts reach.

    The thousandth is left out since a few wrong labels would open the door to
    other languages; the slack is for new texts where few are labelled.  A
    language without a long labelled text gets the familiarity of random letters.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                found = [(name, *familiarity(seen[names.index(name)], text, counted=True))
                         for name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()) if name in names]
                found = [(name, value) for name, value, letters in found if letters >= SURE_LETTERS]
                yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                                  pa.array([f[1] for f in found], pa.float64())], names=["lang", "value"])

    rows = labelled.mapInArrow(run, "lang string, value double").groupBy("lang") \
        .agg(F.percentile_approx("value", 0.001, 10_000).alias("floor")).collect()
    return dict.fromkeys(names, -TABLE_BITS * np.log(2)) | {row["lang"]: row["floor"] - slack for row in rows}


def from_counts(names: tuple[str, ...], seen: np.ndarray, ambiguity: float) -> LanguageModel:
    """Turn trigram counts (languages x table) into bit classifiers and bit weights."""
    codes = codebook(len(names)) if names else np.zeros((0, 0), np.float32)
    share = (seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True) if len(names) else seen
    weights = np.zeros((seen.shape[1] + 1, codes.shape[1]), np.float32)
    for bit in range(codes.shape[1]):
        up = codes[:, bit] > 0
        weights[:-1, bit] = np.log(share[up].mean(axis=0)) - np.log(share[~up].mean(axis=0))
    trust = np.maximum(codes * (share @ weights[:-1]), 1e-6) if len(names) else codes
    return LanguageModel(names, codes, trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-12), weights, ambiguity)


def predict(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Language, score (0 to 1), ambiguity flag and number of letters of each text."""
    n, bits = len(texts), model.codewords.shape[1]
    sums, letters = np.zeros((n, bits)), np.zeros(n, np.int64)
    for points, starts, owners in character_blocks(t.lower() for t in texts):
        rows = np.append(trigrams(points), [1 << TABLE_BITS] * 2)
        np.add.at(letters, owners, np.add.reduceat((rows < 1 << TABLE_BITS).astype(np.int64), starts))
        if bits:
            np.add.at(sums, owners, np.add.reduceat(model.weights[rows], starts, axis=0))
    if not model.languages:
        return [UNKNOWN] * n, np.zeros(n), np.zeros(n, bool), letters
    means = sums / np.maximum(letters, 1)[:, None]
    loss = np.logaddexp(0, -model.codewords[None] * means[:, None, :])
    distance = (loss * model.trust[None]).sum(axis=2)
    nearest = np.sort(distance, axis=1)
    near = np.exp((nearest[:, :1] - distance) * np.minimum(letters, 100)[:, None])
    best = distance.argmin(axis=1)
    gap = nearest[:, 1] - nearest[:, 0] if len(model.languages) > 1 else np.full(n, np.inf)
    known = letters > 0
    names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
    return names, np.where(known, 1 / near.sum(axis=1), 0.0), known & (gap < model.ambiguity), letters


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``lang_pred``, ``score``, ``ambiguous`` and ``n_letters``.

    A null, empty or letterless text is ``und`` with score 0.  Repeated rows
    give repeated results; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                names, score, ambiguous, letters = predict(model, strings(part.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous),
                     pa.array(letters)], names=["key", "lang_pred", "score", "ambiguous", "n_letters"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, lang_pred string, score double, ambiguous boolean, n_letters long") \
        .withColumnRenamed("key", key)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang",
                    sure_letters: int = SURE_LETTERS) -> DataFrame:
    """The rows of ``docs`` whose language is known, with their columns unchanged.

    Rejected: texts without a letter, and texts of ``sure_letters`` letters
    or more that are still ambiguous or, if the model has floors, look less
    familiar than texts in the predicted language do.  Shorter ones stay, and
    a text labelled with a taught language is in that language.
    """
    place = docs.columns.index(text)
    label = docs.columns.index(lang) if lang in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts = strings(part.column(place))
                labels = [None] * len(texts) if label is None else part.column(label).to_pylist()
                names, _, ambiguous, letters = predict(model, texts)
                keep = (letters > 0) & ~(ambiguous & (letters >= sure_letters))
                for row in np.flatnonzero(keep & (letters >= sure_letters)) if model.floors else ():
                    if labels[row] not in model.languages:
                        seen = model.seen[model.languages.index(names[row])]
                        keep[row] = familiarity(seen, texts[row])[0] >= model.floors[names[row]]
                yield part.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)


def fold(key: Column, folds: int = 4) -> Column:
    """Fold of a row by the CRC-32 of its key as text."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))
