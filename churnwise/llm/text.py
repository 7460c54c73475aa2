"""Helpers shared by the operators that read whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Rows handled at once inside a task; a slice of a batch, so long texts do not pile up.
SLICE_ROWS = 512


def map_slices(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema) -> DataFrame:
    """Apply ``fn`` to ``df`` in slices of at most ``SLICE_ROWS`` rows; ``fn`` returns a batch of ``schema``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                yield fn(batch.slice(at, SLICE_ROWS))

    return df.mapInArrow(run, schema)


def strings(column: pa.Array) -> list[str]:
    """The column as Python strings, null as the empty text."""
    return [value or "" for value in column.to_pylist()]


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use, whatever the letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every Unicode code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def character_blocks(texts: Iterable[str], size: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut texts into blocks of about ``size`` code points.

    Yields (code points, start of each piece, index of the text it belongs
    to).  Every piece is padded with a space on both sides; texts longer than
    a block become several pieces, so memory does not grow with text length.
    """
    pieces: list[str] = []
    owners: list[int] = []
    total = 0

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum([0] + [len(p) for p in pieces[:-1]])
        return points, starts, np.array(owners)

    for owner, text in enumerate(texts):
        for at in range(0, len(text), size):
            pieces.append(f" {text[at:at + size]} ")
            owners.append(owner)
            total += len(pieces[-1])
            if total >= size:
                yield block()
                pieces, owners, total = [], [], 0
    if pieces:
        yield block()
