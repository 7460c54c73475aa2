"""Document fingerprints by winnowing.

All runs of ``gram`` characters are hashed; of every ``window`` neighbouring
hashes the smallest is kept, the rightmost on a tie, with its position.  Two
texts that share ``window + gram - 1`` characters in a row therefore always
share a kept hash (Schleimer, Wilkerson and Aiken, 2003).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LOW = np.uint64(0xFFFFFFFF)


def gram_hashes(points: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit hash of every run of ``gram`` code points, as uint64.

    Polynomial hashes of runs of 1, 2, 4, ... characters are joined, so a
    text takes log2(gram) passes instead of one step per character.
    """
    power, size, run = _BASE, 1, points.astype(np.uint64)
    total, length = None, 0
    while True:
        if gram & size:
            if total is None:
                total = run
            else:
                n = len(points) - length - size + 1
                total = total[:n] * np.uint64(power) + run[length:length + n]
            length += size
        if length == gram:
            break
        run = run[:-size] * np.uint64(power) + run[size:]
        power, size = power * power % (1 << 64), size * 2
    total = (total ^ (total >> np.uint64(31))) * _MIX
    return total >> np.uint64(32)


def winnow(text: str, gram: int = 24, window: int = 32, block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions (characters from 0).

    A text shorter than ``gram`` is one run, one with fewer hashes than a
    window is one window, and an empty text has no fingerprint.  Long texts go
    through in blocks of windows, so memory does not grow with their length.
    """
    hashes, places = [], []
    gram = min(gram, len(text))
    window = min(window, len(text) - gram + 1)
    for at in range(0, len(text) - gram - window + 2 if text else 0, block):
        points = np.frombuffer(text[at:at + block + gram + window - 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        found = gram_hashes(points, gram)
        # The hash in the high half and the position, counted down, in the low: the least is the rightmost on a tie.
        least = (found << np.uint64(32)) | (_LOW - np.arange(at, at + len(found), dtype=np.uint64))
        size = 1
        while size * 2 <= window:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < window:
            least = np.minimum(least[:len(least) - window + size], least[window - size:])
        kept = least[np.append(True, least[1:] != least[:-1])]
        hashes.append((kept >> np.uint64(32)).astype(np.uint32))
        places.append((_LOW - (kept & _LOW)).astype(np.uint32))
    if not hashes:
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    kept, position = np.concatenate(hashes), np.concatenate(places)
    new = np.append(True, position[1:] != position[:-1])
    return kept[new], position[new]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two sets of hashes (Jaccard); 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def as_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """The fingerprint as hex: 8 digits of hash and 8 of position for every kept run."""
    return np.column_stack([hashes, positions]).astype(">u4").tobytes().hex()


def edit(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


@dataclass
class _Row:
    key: int | None
    text: str
    kept: tuple[np.ndarray, np.ndarray]


def fingerprint_with_next(docs: DataFrame, gram: int = 24, window: int = 32, key: str = "doc_id", text: str = "text",
                          partitions: int | None = None) -> DataFrame:
    """Fingerprint every text and its edited form, and compare both with each other and with the next text.

    The next text is that of the next larger numeric key, after the last the
    first.  Rows are dealt into key ranges once; the first row of each range
    is also sent to the range before, so no range needs to see another.  Rows
    that repeat a key are ordered by text.  A row without a key has no next
    text (it counts as empty).  A null text counts as empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.min("key"), F.percentile_approx("key", [k / n for k in range(1, n)] or [0.5], 20 * n + 10_000)) \
        .first()
    firsts = np.unique(np.array([cuts[0], *(cuts[1] or [])], np.int64)) if cuts[0] is not None else np.zeros(0, np.int64)
    last = len(firsts) - 1

    @F.arrow_udf("array<int>")
    def ranges(keys: pa.Array) -> pa.Array:
        """Twice the range of the key, and for the first key of a range once more, odd, the range before."""
        missing = keys.is_null().to_numpy(zero_copy_only=False)
        values = keys.fill_null(0).to_numpy()
        own = np.where(missing, -1, np.searchsorted(firsts, values, side="right") - 1)
        first = ~missing & (firsts[np.maximum(own, 0)] == values if len(firsts) else False)
        before = np.where(own > 0, own - 1, last)
        sizes = 1 + first
        out = np.repeat(2 * own, sizes)
        out[np.cumsum(sizes)[first] - 1] = 2 * before[first] + 1
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                                        pa.array(out.astype(np.int32)))

    dealt = rows.select("key", "text", F.explode(ranges("key")).alias("place")) \
        .repartitionById(n, F.pmod(F.shiftright("place", 1), F.lit(n)).cast("int")) \
        .sortWithinPartitions(F.shiftright("place", 1), F.col("place") % 2, "key", "text")

    def finish(row: _Row, following: _Row | None) -> tuple:
        changed = edit(row.text, following.text if following else "")
        other = winnow(changed, gram, window)
        return (row.key, len(row.text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                as_text(*row.kept), as_text(*other), likeness(row.kept[0], other[0]),
                likeness(row.kept[0], following.kept[0] if following else np.zeros(0, np.uint32)))

    names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, place, done, size = None, None, [], 0
        for batch in batches:
            for k, value, at in zip(*(batch.column(c) for c in range(3))):
                at = at.as_py()
                if waiting and (at >> 1 != place or waiting.key is None):
                    done.append(finish(waiting, None))
                    waiting = None
                if at & 1 and not waiting:
                    continue
                row = _Row(k.as_py(), value.as_py(), ())
                row.kept = winnow(row.text, gram, window)
                if waiting:
                    done.append(finish(waiting, row))
                    size += len(waiting.text)
                waiting, place = (None if at & 1 else row), at >> 1
                if size > 4_000_000 or len(done) > 2_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names=names)
                    done, size = [], 0
        if waiting:
            done.append(finish(waiting, None))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names=names)

    return dealt.mapInArrow(run, "key long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double") \
        .withColumnRenamed("key", key)
