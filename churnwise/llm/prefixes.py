"""Prefix trie of conversations: which openings are shared, by whom, and what sharing them saves.

Conversations become arrays of turn ids, range-sharded and sorted so that
those with a common opening lie together.  Each shard pads its arrays into
matrices.  A column that differs from the row above starts a new node there
and in every later column (an accumulated OR), and ``reduceat`` sums the
members of each node, depth by depth.  All measures add up over rows once the
neighbouring rows are known, so nodes that reach over the edge of a matrix are
put together by a small aggregate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialise

ROWS_PER_SHARD = 20_000
# Matrix cells held at once; longer conversations mean fewer rows in a matrix.
CELLS = 1 << 20

_NODE = ("path long, parent long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends array<long>, ends_sha256 string, shared boolean, parent_shared boolean")


def code_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``ids`` of its turns in order, and the UTF-8 ``sizes`` of their texts.

    Turns go by ``turn``, null first, then by role and the beginning of the text.  Null roles and texts
    count as empty, rows without ``conv_id`` belong to no conversation.  Two
    different turns share an id with a chance of 2^-64.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    coded = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("begin"), F.xxhash64(F.octet_length(role), role, text).alias("id"),
                 F.octet_length(text).cast("long").alias("size")).alias("t"))
    ordered = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.col("t.id").alias("ids"), F.col("t.size").alias("sizes"))


def prefix_trie(conversations: DataFrame, rows_per_shard: int = ROWS_PER_SHARD, cells: int = CELLS) -> DataFrame:
    """Every distinct opening of ``conversations`` (conv_id, ids, sizes) as a node of their trie.

    The root is the empty opening.  ``conv_id`` is a node's smallest member;
    ``saved_tokens`` is what storing each text of its subtree once saves, in
    bytes; ``ends_sha256`` digests the members that end there.  Conversations
    without turns belong to the root only; without any conversation there is
    no node.  One task at a time holds a conversation's ids, never its texts.
    """
    stored = materialise(conversations.select("conv_id", "ids", "sizes"))
    n_shards = max(1, -(-stored.count() // rows_per_shard))
    shards = materialise(stored.repartitionByRange(n_shards, "ids", "conv_id").sortWithinPartitions("ids", "conv_id"))
    edges = {r["shard"]: (r["first"], r["last"]) for r in shards.mapInArrow(
        _edge_rows, "shard int, first array<long>, last array<long>").collect()}
    order = sorted(edges)
    before = {s: edges[p][1] for p, s in zip(order, order[1:])}
    after = {s: edges[n][0] for s, n in zip(order, order[1:])}

    def nodes_of_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        above = before.get(shard)
        for rows, below in _matrices(batches, after.get(shard), cells):
            yield _nodes(rows, above, below)
            above = rows[-1][1]

    nodes = materialise(shards.mapInArrow(nodes_of_shard, _NODE))
    parts = nodes.where("shared")
    digests = parts.select("path", "depth", F.explode("ends").alias("end")).repartition("path", "depth") \
        .sortWithinPartitions("path", "depth", "end").mapInArrow(_digest_runs, "path long, depth long, ends_sha256 string")
    joined = parts.groupBy("path", "depth").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.first("parent_shared").alias("parent_shared")).join(digests, ["path", "depth"], "left") \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())))
    joined = materialise(joined)
    whole = nodes.where("not shared").select(*joined.columns).unionByName(joined)
    parents = joined.select(F.col("path").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_first"))
    loose = whole.where("parent_shared").join(parents, ["parent", "depth"], "left") \
        .withColumn("parent_conv_id", F.col("_first"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return whole.where("not parent_shared").select(*columns).unionByName(loose.select(*columns))


def _edge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last array of a shard."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            ids = batch.column("ids")
            first = ids[0].as_py() if first is None else first
            last = ids[-1].as_py()
    if first is not None:
        lists = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([first], lists),
                                          pa.array([last], lists)], ["shard", "first", "last"])


def _matrices(batches: Iterator[pa.RecordBatch], after, cells: int) -> Iterator[tuple[list, object]]:
    """Runs of sorted rows that fit one matrix, each with the ids of the row that follows it."""
    rows, width = [], 1
    for batch in batches:
        ids, sizes = batch.column("ids"), batch.column("sizes")
        for i, conv in enumerate(batch.column("conv_id").to_pylist()):
            row = (conv, ids[i].values.to_numpy(), sizes[i].values.to_numpy())
            wider = max(width, len(row[1]) + 1)
            if rows and (len(rows) + 1) * wider > cells:
                yield rows, row[1]
                rows, wider = [], len(row[1]) + 1
            rows.append(row)
            width = wider
    if rows:
        yield rows, after


def _shared_depth(a, b) -> int:
    """How many leading ids two neighbouring rows share; -1 where there is no neighbour."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.asarray(a[:n]) != np.asarray(b[:n]))
    return int(differ[0]) if len(differ) else n


def _nodes(rows: list, above, below) -> pa.RecordBatch:
    """Nodes of one matrix of sorted rows; column 0 is the root.

    A node is ``shared`` if the row before or after the matrix belongs to it too.
    """
    convs = np.array([conv for conv, _, _ in rows], np.int64)
    length = np.array([len(ids) for _, ids, _ in rows])
    n, width = len(rows), int(length.max()) + 1
    ids, sizes = np.zeros((2, n, width), np.int64)
    for r, (_, own, bytes_) in enumerate(rows):
        ids[r, 1:len(own) + 1], sizes[r, 1:len(own) + 1] = own, bytes_
    inside = np.arange(width) <= length[:, None]
    fresh = np.ones((n, width), bool)
    fresh[1:] = (ids[1:] != ids[:-1]) | (inside[1:] != inside[:-1])
    np.logical_or.accumulate(fresh, axis=1, out=fresh)
    up, down = _shared_depth(above, rows[0][1]), _shared_depth(rows[-1][1], below)
    # Row by row: is the node here new, not just in this matrix but in the whole trie?
    new = fresh & inside
    new[0, :up + 1] = False
    saved = np.cumsum(np.where(inside & ~new, sizes, 0)[:, ::-1], axis=1)[:, ::-1]
    shared_below = np.append(np.where(fresh[1:].any(axis=1), fresh[1:].argmax(axis=1) - 1, width), down)
    leaf = (shared_below < length).astype(np.int64)
    path, columns = np.zeros(n, np.uint64), []
    node_before = shared_before = first_before = path_before = None
    for d in range(width):
        if d:
            path = (path ^ ids[:, d].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            path ^= path >> np.uint64(29)
        starts = np.flatnonzero(fresh[:, d])
        at = np.flatnonzero(inside[starts, d])
        top = starts[at]
        first = np.minimum.reduceat(convs, starts)
        children = new[:, d + 1].astype(np.int64) if d + 1 < width else np.zeros(n, np.int64)
        last = np.append(starts[1:], n)
        shared = np.zeros(len(starts), bool)
        shared[0] |= d <= up
        shared[-1] |= d <= down
        ends = [convs[a:b][length[a:b] == d] for a, b in zip(top, last[at])] if (length == d).any() else [convs[:0]] * len(at)
        if d:
            parents = node_before[top]
            above_it = (path_before[top].view(np.int64), first_before[parents], shared_before[parents])
        else:
            above_it = (np.zeros(len(at), np.int64), None, np.zeros(len(at), bool))
        columns.append((path[top].view(np.int64), above_it[0], np.full(len(at), d), first[at], above_it[1],
                        np.diff(np.append(starts, n))[at], *[np.add.reduceat(x, starts)[at] for x in (children, leaf, saved[:, d])],
                        ends, shared[at], above_it[2]))
        node_before, shared_before, first_before, path_before = np.cumsum(fresh[:, d]) - 1, shared, first, path
    flat = [np.concatenate([c[i] for c in columns]) for i in (0, 1, 2, 3, 5, 6, 7, 8, 10, 11)]
    parent_conv = pa.concat_arrays([pa.nulls(len(c[0]), pa.int64()) if c[4] is None else pa.array(c[4], pa.int64()) for c in columns])
    ends = [e for c in columns for e in c[9]]
    kept = pa.array([e if s else [] for e, s in zip(ends, flat[8])], pa.list_(pa.int64()))
    digests = pa.array([None if s else _digest(e) for e, s in zip(ends, flat[8])], pa.string())
    arrays = [*flat[:4], parent_conv, *flat[4:8], kept, digests, *flat[8:]]
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a) for a in arrays],
                                      [c.split()[0] for c in _NODE.split(", ")])


def _digest(convs: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, convs.tolist())).encode()).hexdigest()


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the ids of every run of equal nodes, fed id by id: a long run needs no memory."""
    node, state, done = None, None, []
    for batch in batches:
        for path, depth, end in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (path, depth) != node:
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (path, depth), hashlib.sha256(str(end).encode())
            else:
                state.update(f",{end}".encode())
        if done:
            yield _digest_rows(done)
            done = []
    if node is not None:
        yield _digest_rows([(*node, state.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    path, depth, digest = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(path, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest)],
                                      ["path", "depth", "ends_sha256"])
