"""Boosted-tree trials judged together: many settings and feature sets in one Spark job.

A search compares hundreds of small variants of one model on the same rows.
Rows are coded once (each feature as its quantile bin, one byte) and dealt by
a hash into blocks of bounded size.  A task takes a block, grows the trees of
its share of the trials there and ranks the block's held-back rows, so a trial
learns from all rows and is judged on all of them; its AUC counts the pairs
within blocks.  A larger table has more blocks, never larger ones.

Trees are grown by the rule of Spark's ``GBTClassifier`` (log-loss residuals,
variance splits, mean leaves), so the settings found here carry over to it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.modeling.preparation import PREFIX
from churnwise.modeling.trials import LABEL, STOPS, WEIGHT, stop_flag
from churnwise.session import materialise
from churnwise.spec import GRAIN

ROWS_PER_BLOCK = 20_000
BINS = 256
TASKS_PER_CORE = 6


@dataclass(frozen=True)
class Boosting:
    """Settings of one trial; boosting ends once ``patience`` rounds in a row rank held-back rows no better."""

    rounds: int = 500
    depth: int = 4
    learning_rate: float = 0.1
    borders: int = 40
    subsample: float = 1.0
    patience: int = 20
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Settings of a random forest; every node chooses among a random few features, as many as their square root."""

    trees: int = 100
    depth: int = 5
    borders: int = 31
    seed: int = 0


@dataclass(frozen=True)
class Trial:
    """Trees with ``features`` learn from the row groups ``fit`` and are judged on each group of ``judge``."""

    features: tuple[str, ...]
    fit: tuple[int, ...] = (0,)
    judge: tuple[int, ...] = (1,)
    settings: Boosting | Forest = Boosting()


@dataclass(frozen=True)
class Outcome:
    """Ranking AUC, mean of true positive and true negative rate (None with one class only), rounds kept."""

    auc: float | None
    class_rate: float | None
    rounds: int


class JointCodes:
    """Codes of a feature table, a row per feature, in which features with few bins share one code.

    Summing rows by a shared code and then spreading its cells over the
    features costs one pass over the rows instead of one for each feature.
    """

    def __init__(self, codes: np.ndarray, most: int = BINS):
        sizes = codes.max(axis=1, initial=0).astype(np.int64) + 1
        self.codes, self.bins, self.n_bins = codes, int(sizes.max(initial=1)), int(sizes.sum())
        self.feature_of, starts = np.repeat(np.arange(len(codes)), sizes), np.cumsum(sizes) - sizes
        self.bin_of = np.arange(self.n_bins) - starts[self.feature_of]
        shared: list[list[int]] = []
        for f in np.argsort(-sizes, kind="stable"):
            fits = next((g for g in shared if sizes[g].prod() * sizes[f] <= most), None)
            shared.append([f]) if fits is None else fits.append(f)
        self.groups = []
        for members in shared:
            steps = np.cumprod([1, *sizes[members]])
            slots = np.flatnonzero(np.isin(self.feature_of, members))
            step_of = dict(zip(members, steps))
            cells, step = np.arange(steps[-1])[:, None], np.array([step_of[f] for f in self.feature_of[slots]])
            spread = cells // step % sizes[self.feature_of[slots]] == self.bin_of[slots]
            self.groups.append((steps[:-1] @ codes[members].astype(np.int64), slots, spread.astype(float)))

    def sums(self, rows: np.ndarray | slice, node: np.ndarray | int, n_nodes: int, *values: np.ndarray) -> np.ndarray:
        """``values`` of ``rows``, summed per node and bin of every feature."""
        out, values = np.empty((len(values), n_nodes, self.n_bins)), [v[rows] for v in values]
        for codes, slots, spread in self.groups:
            size = len(spread)
            cell = codes[rows] if n_nodes == 1 else node * size + codes[rows]
            for of_value, value in zip(out, values):
                of_value[:, slots] = np.bincount(cell, value, n_nodes * size).reshape(n_nodes, size) @ spread
        return out


def boosted_tree(joint: JointCodes, n_learn: int, target: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Value that a regression tree grown on the first ``n_learn`` rows gives every row.

    While nodes are few, each keeps its rows in order, and of two sister nodes
    only the one with fewer rows is summed: the other has the rest of their
    parent.  ``tree_values`` grows the levels below.
    """
    weighted, total = weight * target, weight[:n_learn].sum()
    value, values = np.empty(len(weight)), [weighted[:n_learn].sum() / total if total > 0 else 0.0]
    nodes, sums = [np.arange(len(weight))], joint.sums(slice(n_learn), 0, 1, weight, weighted)
    for level in range(depth):
        learning = sum(np.searchsorted(rows, n_learn) for rows in nodes)
        if 2 * len(nodes) * joint.n_bins > learning * len(joint.codes):
            node = np.full(len(weight), -1)
            for number, rows in enumerate(nodes):
                node[rows], value[rows] = number, values[number]
            return tree_values(joint.codes, target, weight, np.arange(n_learn), depth - level, joint.bins, start=(value, node))
        useful, feature, border, means = _best_borders(joint, sums)
        children = []
        for number, rows in enumerate(nodes):
            if not useful[number]:
                value[rows] = values[number]
                continue
            right = joint.codes[feature[number]][rows] > border[number]
            if level + 1 < depth:
                children += [rows[~right], rows[right]]
            else:
                value[rows] = means[number][right.view(np.uint8)]
        if not children:
            return value
        nodes, values = children, means[useful].ravel()
        sums = _child_sums(joint, children, n_learn, weight, weighted, sums[:, useful])
    return value


def _child_sums(joint, children, n_learn, weight, weighted, above):
    """Sums of pairs of sister nodes, whose parents have the sums ``above``."""
    learning = [rows[:np.searchsorted(rows, n_learn)] for rows in children]
    sizes, pairs = np.array([len(rows) for rows in learning]).reshape(-1, 2), np.arange(len(children) // 2)
    fewer = 2 * pairs + sizes.argmin(axis=1)
    part = joint.sums(np.concatenate([learning[i] for i in fewer]), np.repeat(pairs, sizes.min(axis=1)), len(pairs),
                      weight, weighted)
    sums = np.empty((2, len(children), joint.n_bins))
    sums[:, fewer], sums[:, fewer ^ 1] = part, above - part
    return sums


def _best_borders(joint, sums):
    """For every node: whether a split helps, the best feature, the last bin that goes left, and both sides' means."""
    nodes, total = np.arange(sums.shape[1]), sums[:, :, joint.feature_of == 0].sum(axis=2, keepdims=True)
    left = np.cumsum(sums, axis=2) - joint.feature_of * total
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] * left[1] / left[0] + right[1] * right[1] / right[0]
        gain[(left[0] <= 1e-9) | (right[0] <= 1e-9)] = 0.0
        top = gain.argmax(axis=1)
        means = np.stack([side[1, nodes, top] / side[0, nodes, top] for side in (left, right)], axis=1)
    useful = gain[nodes, top] > total[1, :, 0] ** 2 / np.maximum(total[0, :, 0], 1e-300) + 1e-9
    return useful, joint.feature_of[top], joint.bin_of[top], means


def tree_values(codes: np.ndarray, target: np.ndarray, weight: np.ndarray, learns: np.ndarray, depth: int,
                bins: int, chosen: int | None = None, draw: np.random.Generator | None = None,
                start: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Value that a regression tree grown on the rows ``learns`` gives every row.

    ``codes`` holds a row per feature.  All nodes of a level are split at once,
    each by the best of all features or of ``chosen`` ones that ``draw`` picks for it.
    ``start`` has the values and nodes (-1: done) of a tree to grow on.
    """
    total = weight[learns].sum()
    value = np.full(codes.shape[1], (weight[learns] @ target[learns]) / total if total > 0 else 0.0)
    node = np.zeros(codes.shape[1], np.int64)
    if start is not None:
        value, node = start
    n_nodes = int(node.max(initial=0)) + 1
    for _ in range(depth):
        learns = learns[node[learns] >= 0]
        if not len(learns):
            break
        seen, drawn = codes[:, learns], None
        if chosen is not None:
            drawn = draw.random((len(codes), n_nodes)).argsort(axis=0)[:chosen]
            seen = codes[drawn[:, node[learns]], learns]
        feature, border, means = _best_splits(seen, weight[learns], target[learns], node[learns], n_nodes, bins)
        if drawn is not None:
            feature = np.where(feature >= 0, drawn[feature, np.arange(n_nodes)], -1)
        at = np.flatnonzero(node >= 0)
        at = at[feature[node[at]] >= 0]
        parent = node[at]
        right = (codes[feature[parent], at] > border[parent]).astype(np.int64)
        value[at] = means[parent, right]
        node[:] = -1
        node[at] = 2 * (np.cumsum(feature >= 0) - 1)[parent] + right
        n_nodes = 2 * int((feature >= 0).sum())
    return value


def _best_splits(codes, weight, target, node, n_nodes, bins):
    """Best feature (-1: none) of every node, the last bin that goes left, and the means of both sides.

    Weight and weighted target are summed per cell of (feature, node, bin) by
    ``_cells``, and each cell is tried as the last one that goes left.
    """
    weighted, nodes, n_features = weight * target, np.arange(n_nodes), len(codes)
    starts, bin_of, sums_w, sums_t = _cells(codes, weight, weighted, node, n_nodes, bins)
    sizes = np.diff(starts, append=len(bin_of))
    of = np.repeat(np.tile(nodes, n_features), sizes)
    sums = []
    for by_cell, values in ((sums_w, weight), (sums_t, weighted)):
        running = np.cumsum(by_cell)
        before = np.concatenate(([0.0], running))[starts]
        sums += [running - np.repeat(before, sizes), np.bincount(node, values, n_nodes)]
    left_w, all_w, left_t, all_t = sums
    right_w, right_t = all_w[of] - left_w, all_t[of] - left_t
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_t * left_t / left_w + right_t * right_t / right_w
    gain[(left_w <= 1e-9) | (right_w <= 1e-9)] = 0.0
    highest = np.maximum.reduceat(gain, starts).reshape(n_features, n_nodes)
    feature = highest.argmax(axis=0)
    top, chosen = highest[feature, nodes], feature * n_nodes + nodes
    wanted = np.full(n_features * n_nodes, -1.0)
    wanted[chosen] = top
    hits = np.flatnonzero(gain == np.repeat(wanted, sizes))
    first = hits[np.searchsorted(hits, starts[chosen])]
    useful = top > all_t ** 2 / np.maximum(all_w, 1e-300) + 1e-9
    with np.errstate(divide="ignore", invalid="ignore"):
        means = np.stack([left_t[first] / left_w[first], right_t[first] / right_w[first]], axis=1)
    return np.where(useful, feature, -1), bin_of[first], means


def _cells(codes, weight, weighted, node, n_nodes, most_bins):
    """First cell of every feature and node, each cell's bin, and the sums of weight and weighted target per cell.

    Features are summed one after the other, so that the sums stay in the
    processor's cache.  Where a feature's cells outnumber the rows, only those
    that occur are kept.
    """
    found, n_cells, few = [], 0, n_nodes * most_bins <= 2 * len(node)
    for code in codes:
        bins = most_bins if few else int(code.max()) + 1
        cell, size, starts = node * bins + code, n_nodes * bins, np.arange(n_nodes) * bins
        if size > 2 * len(cell):
            # Numbers the cells that occur in ascending order, without sorting the values.
            occurs = np.zeros(size, bool)
            occurs[cell] = True
            cells, place = np.flatnonzero(occurs), np.empty(size, np.int64)
            size = len(cells)
            place[cells] = np.arange(size)
            cell, starts, bin_of = place[cell], np.searchsorted(cells, starts), cells % bins
        else:
            bin_of = np.tile(np.arange(bins), n_nodes)
        found.append((starts + n_cells, bin_of, np.bincount(cell, weight, size), np.bincount(cell, weighted, size)))
        n_cells += size
    return [np.concatenate(part) for part in zip(*found)]


def ranking_counts(score: np.ndarray, positive: np.ndarray, copies: np.ndarray | None = None) -> tuple[float, int]:
    """Pairs of a positive and a negative row that ``score`` puts in order (ties: half), and all such pairs.

    ``copies`` says how many equal rows each row stands for.
    """
    copies = np.ones(len(score), np.int64) if copies is None else copies
    order = np.argsort(score[~positive])
    negatives, of_positive = score[~positive][order], copies[positive]
    below = np.concatenate(([0], np.cumsum(copies[~positive][order])))
    lower, upper = (below[np.searchsorted(negatives, score[positive], side)] for side in ("left", "right"))
    return float(of_positive @ (lower + upper)) / 2, int(of_positive.sum() * below[-1])


def boosted_margins(codes: np.ndarray, positive: np.ndarray, weight: np.ndarray, fit: np.ndarray, stops: np.ndarray,
                    s: Boosting, copies: np.ndarray | None = None) -> tuple[np.ndarray, int]:
    """Margin of every row after the best round, and that round.

    Trees learn from the rows in ``fit`` but not in ``stops``; how well they
    rank the rows in both decides which round is best.  If these are all of one
    class, trees learn from them too and ``patience`` rounds are kept.
    ``copies`` says how many equal rows each row stands for.
    """
    learns, judges = fit & ~stops, fit & stops
    judged = bool(learns.any()) and 0 < positive[judges].sum() < judges.sum()
    if not judged:
        learns = fit
    order, n_learn = np.argsort(~learns, kind="stable"), int(learns.sum())
    joint, sign, weight = JointCodes(codes[:, order]), np.where(positive[order], 1.0, -1.0), weight[order]
    judges = np.flatnonzero(judges[order])
    called, copies = sign[judges] > 0, None if copies is None else copies[order][judges]
    margin = np.zeros(len(sign))
    best, best_round, best_rank = margin, 0, -1.0
    draw = np.random.default_rng(s.seed)
    for done in range(1, (s.rounds if judged else min(s.rounds, s.patience)) + 1):
        target = sign if done == 1 else 4.0 * sign / (1.0 + np.exp(np.clip(2.0 * sign * margin, -60, 60)))
        drawn = weight
        if s.subsample < 1:
            drawn = weight.copy()
            drawn[:n_learn][draw.random(n_learn) >= s.subsample] = 0.0
        margin = margin + (1.0 if done == 1 else s.learning_rate) * boosted_tree(joint, n_learn, target, drawn, s.depth)
        rank = ranking_counts(margin[judges], called, copies)[0] if judged else done
        if rank > best_rank:
            best, best_round, best_rank = margin, done, rank
        elif done - best_round >= s.patience:
            break
    found = np.empty(len(best))
    found[order] = best
    return found, best_round


def forest_margins(codes: np.ndarray, positive: np.ndarray, weight: np.ndarray, fit: np.ndarray,
                   s: Forest) -> tuple[np.ndarray, int]:
    """How far each row's mean share of positives in the trees' leaves is above one half, and the number of trees.

    Every tree learns from its own draw, with repeats, of the rows in ``fit``.
    """
    draw, share, label = np.random.default_rng(s.seed), np.zeros(len(fit)), positive.astype(float)
    chosen, bins = int(np.ceil(np.sqrt(len(codes)))), int(codes.max(initial=0)) + 1
    for _ in range(s.trees):
        copies = draw.poisson(1.0, len(fit)) * fit
        share += tree_values(codes, label, weight * copies, np.flatnonzero(copies), s.depth, bins, chosen, draw)
    return share / s.trees - 0.5, s.trees


def _coarser(codes: np.ndarray, borders: int) -> np.ndarray:
    """Codes with at most ``borders`` borders a feature, neighbouring bins merged evenly."""
    sizes = codes.max(axis=1, initial=0).astype(np.int64)[:, None] + 1
    return np.where(sizes > borders + 1, codes * np.int64(borders + 1) // sizes, codes).astype(np.uint8)


_BLOCK = "block int, codes binary, grp binary, positive binary, stops binary, weight binary"
_JUDGED = "trial int, grp int, ordered double, pairs bigint, tp bigint, p bigint, tn bigint, q bigint, rounds int"


class TrialTable:
    """Rows coded and stored once, on which any number of trials are judged.

    ``rows`` are prepared rows with label and weight; ``group`` gives each a
    small number that trials refer to (0 to 255).  Rows in ``stops`` decide
    how many rounds are kept; by default those of a fifth of the parents.
    """

    def __init__(self, rows: DataFrame, features: list[str], group: Column, stops: Column | None = None,
                 rows_per_block: int = ROWS_PER_BLOCK):
        self.features = sorted(features)
        cols = [f"{PREFIX}{f}" for f in self.features]
        shares = [i / BINS for i in range(1, BINS)]
        stats = rows.agg(F.count(F.lit(1)), *[F.percentile_approx(c, shares, 10 * BINS) for c in cols]).first()
        borders = [np.unique(np.array(b or [], float)) for b in stats[1:]]
        self.n_blocks = max(1, -(-stats[0] // rows_per_block))
        key = F.xxhash64(*GRAIN)
        dealt = rows.select(F.pmod(key, F.lit(self.n_blocks)).cast("int").alias("block"), key.alias("key"),
                            group.cast("int").alias("grp"), (F.col(LABEL) == 1).alias("positive"),
                            (stop_flag() if stops is None else stops).alias(STOPS), WEIGHT, *cols)

        def pack(block: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values(["key", *cols], kind="stable")
            codes = np.stack([np.searchsorted(b, block[c].to_numpy(float)).astype(np.uint8)
                              for b, c in zip(borders, cols)])
            return pd.DataFrame({"block": [int(block["block"].iloc[0])], "codes": [codes.tobytes()],
                                 "grp": [block["grp"].to_numpy(np.uint8).tobytes()],
                                 "positive": [block["positive"].to_numpy(bool).tobytes()],
                                 "stops": [block[STOPS].to_numpy(bool).tobytes()],
                                 "weight": [block[WEIGHT].to_numpy(float).tobytes()]})

        # One block a partition: by hash, some would get several and others none.
        self.blocks = materialise(dealt.repartitionById(self.n_blocks, "block").groupBy("block").applyInPandas(pack, _BLOCK))

    def judge(self, trials: list[Trial]) -> list[dict[int, Outcome]]:
        """Outcome of every trial on each group it is judged on, from one job over all blocks."""
        slots = {f: i for i, f in enumerate(self.features)}
        work = [(number, [slots[f] for f in sorted(t.features)], t) for number, t in enumerate(trials)]
        cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        # Trials differ much in length, so there are several tasks for every core.
        shares = min(len(trials), max(1, -(-TASKS_PER_CORE * cores // self.n_blocks)))
        dealt = self.blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(max(shares, 1) - 1))))
        if shares > 1:
            dealt = dealt.repartitionById(shares * self.n_blocks, F.col("share") * self.n_blocks + F.col("block"))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    yield pd.DataFrame([judged for number, columns, trial in work[row.share::shares]
                                        for judged in _judge_block(row, number, columns, trial)],
                                       columns=[c.split()[0] for c in _JUDGED.split(", ")])

        sums = dealt.mapInPandas(run, _JUDGED).groupBy("trial", "grp").agg(
            *[F.sum(c).alias(c) for c in ("ordered", "pairs", "tp", "p", "tn", "q")], F.max("rounds").alias("rounds"))
        found: dict[int, dict[int, Outcome]] = defaultdict(dict)
        for r in sums.collect():
            both = r["p"] > 0 and r["q"] > 0
            found[r["trial"]][r["grp"]] = Outcome(r["ordered"] / r["pairs"] if r["pairs"] else None,
                                                  (r["tp"] / r["p"] + r["tn"] / r["q"]) / 2 if both else None, r["rounds"])
        nothing = Outcome(None, None, 0)
        return [{g: found[number].get(g, nothing) for g in trial.judge} for number, trial in enumerate(trials)]


def _judge_block(block, number: int, columns: list[int], trial: Trial) -> Iterator[tuple]:
    """Fit one trial on one block and count what it gets right in each group it is judged on."""
    group, positive, stops = (np.frombuffer(b, t) for b, t in
                              ((block.grp, np.uint8), (block.positive, bool), (block.stops, bool)))
    codes = np.frombuffer(block.codes, np.uint8).reshape(-1, len(group))[columns]
    used = np.isin(group, (*trial.fit, *trial.judge))
    group, positive, stops, weight = (v[used] for v in (group, positive, stops, np.frombuffer(block.weight)))
    fit = np.isin(group, trial.fit)
    if not columns or not fit.any():
        return
    codes, copies = _coarser(codes, trial.settings.borders)[:, used], np.ones(len(group), np.int64)
    if isinstance(trial.settings, Forest):
        margin, rounds = forest_margins(codes, positive, weight, fit, trial.settings)
    else:
        if trial.settings.subsample >= 1:
            codes, (group, positive, stops, fit), weight, copies = _distinct(codes, (group, positive, stops, fit), weight)
        margin, rounds = boosted_margins(codes, positive, weight, fit, stops, trial.settings, copies)
    for g in trial.judge:
        here = group == g
        label, called, n = positive[here], margin[here] > 0, copies[here]
        yield (number, g, *ranking_counts(margin[here], label, n), int(n[called & label].sum()), int(n[label].sum()),
               int(n[~called & ~label].sum()), int(n[~label].sum()), rounds)


def _distinct(codes, marks, weight):
    """Codes, marks and summed weight of the distinct rows, and how many each stands for.

    Only a table whose few features have fewer combinations than it has rows is made shorter.
    """
    key, size = np.zeros(codes.shape[1], np.int64), 1
    for part in (*codes, *marks):
        if size > len(key):
            return codes, marks, weight, np.ones(len(key), np.int64)
        steps = int(part.max()) + 1
        key, size = key * steps + part, size * steps
    _, first, place, copies = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return codes[:, first], tuple(m[first] for m in marks), np.bincount(place, weight), copies


def with_settings(base: Boosting, params: dict) -> Boosting:
    """``base`` with searched values in place; whole-number settings are rounded."""
    whole = ("rounds", "depth", "borders")
    return replace(base, **{k: int(v) if k in whole else float(v) for k, v in params.items()})
