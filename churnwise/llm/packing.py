"""Best-fit packing of tokenised documents into fixed-length training sequences.

Packing is planned on the histogram of piece lengths, not on the pieces: at
most ``capacity`` counts reach the driver, and best-fit runs over whole
blocks of equal sequences.  Every piece then finds its planned place from its
rank among the pieces of the same length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.text import SLICE_ROWS, strings
from churnwise.llm.totals import hash_cells, rank_in_groups
from churnwise.session import materialise

# Words of the byte-level vocabulary: how it splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# White space as the vocabulary means it; Python counts four control characters more.
BLANKS = re.compile(r"[^\S\x1c-\x1f]+")
# Splitting by SPLIT fails on runs of a million blanks, as it keeps a way back for each of them.
LONG_RUN = 500_000


def read_ranks(folder: str | None = None) -> bytes:
    """The byte-pair ranks in ``folder``, by default that named by ``TOKENIZER_DIR``; under 1 MB."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    """The tokenizer of a rank file; the end-of-text marker in a text gets the id after the last rank."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def encode(ranks: bytes, text: str) -> np.ndarray:
    """Token ids of a text of any kind and length.

    A very long run of white space is one word, without its last character if
    a word follows, so it can be encoded apart from the text around it.
    """
    ids = encoder(ranks).encode_to_numpy
    if len(text) < LONG_RUN:
        return ids(text, allowed_special="all")
    parts, at = [], 0
    for run in BLANKS.finditer(text):
        start, end = run.span()
        if end - start >= LONG_RUN:
            if end < len(text) and not text.startswith(END_OF_TEXT, end):
                end -= 1
            parts += [ids(text[at:start], allowed_special="all"), encoder(ranks, r"\s+").encode_to_numpy(text[start:end])]
            at = end
    return np.concatenate([*parts, ids(text[at:], allowed_special="all")])


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2, key: str = "doc_id",
                 text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenise every text, append ``end_id`` and cut what is longer than ``capacity``.

    One row per piece: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers) and, if asked for, ``ids``.
    The first piece takes what is left over, all others are full.  A null or
    empty text is one piece with the end id alone.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                rows, cut = [], []
                for row, value in enumerate(strings(part.column(1))):
                    ids = np.append(encode(ranks, value), end_id).astype("<u4")
                    edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    if len(ids) <= capacity:
                        edges = [0, len(ids)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append((row, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                        if keep_ids:
                            cut.append(ids[a:b].astype(np.int32))
                table = np.array(rows, np.int64).reshape(-1, 5)
                columns = [part.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                           *[pa.array(table[:, k]) for k in (2, 3, 4)]]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(cut, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)


def plan_sequences(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts of lengths.

    Returns blocks, one row each: length, first rank, first sequence, pieces
    per sequence, offset of the first of them.  Sequences are kept as runs of
    neighbours with equal room, so the work depends on ``capacity`` alone and
    not on how many pieces there are.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    blocks, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            space = next((r for r in range(length, capacity) if room[r]), capacity)
            fit = space // length
            if space < capacity:
                first, n = room[space].pop()
            else:
                first, n = opened, -(-left // fit)
                opened += n
            full = min(n, left // fit)
            if full:
                blocks.append((length, rank, first, fit, capacity - space))
                room[space - fit * length].append((first, full))
                rank, left = rank + full * fit, left - full * fit
            if full < n and left:
                # Fewer pieces than fit: they all go to the next sequence.
                blocks.append((length, rank, first + full, left, capacity - space))
                room[space - left * length].append((first + full, 1))
                full, left = full + 1, 0
            if full < n:
                room[space].append((first + full, n - full))
    return np.array(blocks, np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` needs ``id``, ``piece`` and ``length`` and is read three
    times, so pass a stored table.  No piece may be longer than ``capacity``.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    blocks = plan_sequences(counts, capacity)
    blocks = blocks[np.lexsort((blocks[:, 1], blocks[:, 0]))]
    starts = (blocks[:, 0] << 50) + blocks[:, 1]
    ranked = rank_in_groups(pieces.withColumn("_cell", hash_cells(sum(counts.values()), "id", "piece")), ["length"],
                            "_cell", [F.col("id"), F.col("piece")], "_rank").drop("_cell")
    length_at, rank_at = ranked.columns.index("length"), ranked.columns.index("_rank")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(length_at).to_numpy(), batch.column(rank_at).to_numpy()
            block = blocks[np.searchsorted(starts, (length << 50) + rank, side="right") - 1]
            turn = rank - block[:, 1]
            columns = [c for k, c in enumerate(batch.columns) if k != rank_at]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(block[:, 2] + turn // block[:, 3]),
                 pa.array(block[:, 4] + turn % block[:, 3] * length)],
                names=[n for n in batch.schema.names if n != "_rank"] + ["sequence_id", "offset"])

    return ranked.mapInArrow(run, ranked.drop("_rank").select("*", F.lit(0).cast("long").alias("sequence_id"),
                                                              F.lit(0).cast("long").alias("offset")).schema)


def pack(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2, key: str = "doc_id",
         text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens; one row per piece, see above.

    Pieces are written to the checkpoint folder once, since texts are
    tokenised only there.  An empty table gives an empty result.
    """
    pieces = materialise(token_pieces(docs, ranks, capacity, end_id, key, text, keep_ids))
    return place_pieces(pieces, capacity).withColumnRenamed("id", key)
